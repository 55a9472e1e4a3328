"""Document fingerprints: the smallest hashes of a text's word shingles.

A sketch is the sorted list of the ``SIZE`` smallest distinct shingle hashes (all of them, if there are
fewer). Sketches of the parts of a text merge into the sketch of all their shingles. Two sketches
estimate how alike their shingle sets are, how much of one is in the other, and how many shingles each
text has. Below ``SIZE`` shingles every figure is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestflow.llm.columns import bind, lower_ascii, run_hashes

SIZE = 128
SHINGLE = 5
SPACES = "[\\x20\\x09-\\x0D]+"


def sketch(text: Column, width: int = SHINGLE, size: int = SIZE) -> Column:
    """The sketch of a text, as an array of longs.

    Words are separated by white space and lower-cased from A to Z. A text of fewer than ``width`` words
    is one shingle; null texts and texts without words have an empty sketch.
    """
    def hashed(words: Column) -> Column:
        return F.slice(run_hashes(words, width), 1, F.greatest(F.size(words) - (width - 1), F.lit(1)))

    words = F.array_remove(F.split(lower_ascii(text), SPACES), "")
    return smallest(bind(words, hashed), size)


def smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return smallest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of all shingles of two texts that both have, from 0 to 1; two empty texts are alike."""
    both = F.size(F.array_intersect(merged(a, b, size), F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(both / F.size(merged(a, b, size)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles."""
    covered = (F.element_at(a, -1) / F.lit(2.0 ** 64)) + 0.5
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / covered)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has, from 0 to 1; an empty ``a`` is contained."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def printed(a: Column) -> Column:
    """The sketch as text: its hashes, eight bytes each, in base 64."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``sketch`` and estimated ``n_shingles`` of every row; repeated rows stay repeated."""
    return (docs.select(F.col(id_col).alias("doc_id"), F.explode(F.array(sketch(F.col(text_col)))).alias("sketch"))
            .select("doc_id", "sketch", distinct_shingles(F.col("sketch")).alias("n_shingles")))


def merge_fingerprints(parts: DataFrame, id_col: str = "doc_id", sketch_col: str = "sketch") -> DataFrame:
    """The sketches of each id's parts as one. Hashes are combined as rows, so an id may have any number of parts."""
    hashes = parts.select(F.col(id_col).alias("doc_id"), F.explode_outer(sketch_col).alias("hash")).distinct()
    ranked = Window.partitionBy("doc_id").orderBy("hash")
    return (hashes.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= SIZE)
            .groupBy("doc_id").agg(F.sort_array(F.collect_list("hash")).alias("sketch")))
