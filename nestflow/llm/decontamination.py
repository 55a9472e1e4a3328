"""Find benchmark passages in documents by winnowed fingerprints, then extend the hits word by word.

Every text is cut into words, every run of ``GRAM`` words is hashed, and of each ``WINDOW`` hashes in a
row only the smallest is kept. A passage of ``GRAM + WINDOW - 1`` shared words holds a whole such window
in both texts, so both keep the same hash of it: no shared passage of that length is missed, while
only about two of ``WINDOW + 1`` hashes are joined. Each match fixes how document and item lie over
each other; the words are then compared along the whole item, so a hash alone decides nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.columns import bind, lower_ascii, run_hashes, spans
from nestflow.llm.tables import read, save

SPAN = 13            # item words in a row that count as a shared passage
GRAM = 5
WINDOW = SPAN - GRAM + 1
WORD_SHARE = 20      # a document is contaminated when at least one word in this many is hit
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII digits, letters (lower-cased) and all other characters above ASCII; none for null."""
    parts = F.split(lower_ascii(text), SEPARATORS)
    return F.filter(parts, lambda w: w != "")


def winnow(hashes: Column) -> Column:
    """``(hash, at)`` of the smallest hash in each window, the leftmost if tied.

    The upper half of a hash and its position share one long, so that the smallest long of a
    window is its smallest hash at its leftmost place. Windows cut off by the end of the text add a few more.
    """
    def kept(h: Column) -> Column:
        ranked = F.transform(h, lambda x, i: x.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(i.cast("long")))
        smallest = bind(ranked, lambda r: F.array_distinct(F.transform(
            r, lambda x, i: F.least(x, *(F.get(r, i + j) for j in range(1, WINDOW))))))
        return F.transform(smallest, lambda x: bind(
            x.bitwiseAND(F.lit((1 << 32) - 1)).cast("int"), lambda i: F.struct(F.get(h, i).alias("hash"), i.alias("at"))))

    return bind(hashes, kept)


def marks(w: Column, short: list[int]) -> Column:
    """A text's fingerprints: the winnowed ones, and every run of words as long as some short item."""
    runs = [F.transform(run_hashes(w, n), lambda h, i: F.struct(F.bitwise_not(h).alias("hash"), i.alias("at"))) for n in short]
    return F.concat(winnow(run_hashes(w, GRAM)), *runs)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """All passages that documents share with benchmark items: ``doc_id, item_id, first, last``.

    A passage is a run of at least ``SPAN`` words of one item, or a whole item that has fewer; ``first``
    and ``last`` are word positions in the document, from 0, both within the passage. Null and wordless
    texts share nothing. Equal items are all reported.
    """
    items = save(benchmark.select(F.col(item_col).alias("item_id"), words(F.col(item_text_col)).alias("item"))
                 .where(F.size("item") > 0), "items")
    short = sorted(r.n for r in items.where(F.size("item") < SPAN).select(F.size("item").alias("n")).distinct().collect())
    whole = F.get(run_hashes(F.col("item"), SPAN), F.lit(0))
    own = F.when(F.size("item") >= SPAN, winnow(run_hashes(F.col("item"), GRAM))).otherwise(
        F.array(F.struct(F.bitwise_not(whole).alias("hash"), F.lit(0).alias("at"))))
    item_marks = save(items.select("item_id", F.size("item").alias("n"), F.explode(own).alias("m"))
                      .select("item_id", "n", "m.hash", F.col("m.at").alias("item_at")), "item-marks")

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = (texts.select("doc_id", F.explode(bind(words(F.col("text")), lambda w: marks(w, short))).alias("m"))
             .select("doc_id", "m.hash", "m.at").join(item_marks, "hash")
             .groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "n", (F.col("at") - F.col("item_at")).alias("offset"))).alias("hits")))
    found = save(found.withColumnRenamed("doc_id", "found_id"), "fingerprint-hits")

    # Lay each item over its document and compare word by word.
    start, skipped = F.greatest(F.col("hit.offset"), F.lit(0)), F.greatest(-F.col("hit.offset"), F.lit(0))
    # The documents found grow with the corpus, so this is planned as a shuffle join at every size.
    laid = (texts.join(found.hint("merge"), texts.doc_id.eqNullSafe(found.found_id))
            .select("doc_id", F.explode(bind(words(F.col("text")), lambda w: F.transform("hits", lambda hit: F.struct(
                hit.alias("hit"), F.slice(w, F.greatest(hit["offset"], F.lit(0)) + 1,
                                          hit["n"] - F.greatest(-hit["offset"], F.lit(0))).alias("part"))))).alias("x"))
            .select("doc_id", "x.hit", "x.part")
            .select("doc_id", "hit.item_id", start.alias("start"), skipped.alias("skipped"), "part"))
    agree = F.array_join(F.transform("part", lambda w, j: F.when(
        F.get(F.col("item"), F.col("skipped") + j) == w, "1").otherwise("0")), "")
    runs = F.filter(spans(agree, "1+"), lambda run: run["last"] - run["first"] >= F.least(F.lit(SPAN), F.size("item")))
    return (laid.join(items.withColumnRenamed("item_id", "own_id"), F.col("item_id").eqNullSafe(F.col("own_id")))
            .select("doc_id", "item_id", "start", F.explode(runs).alias("run"))
            .select("doc_id", "item_id", (F.col("start") + F.col("run.first")).alias("first"),
                    (F.col("start") + F.col("run.last") - 1).alias("last")).distinct())


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Tells documents apart that have no id, or the same one."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How much of each document is benchmark text, and whether it is contaminated.

    Returns one row per document row: ``key`` (its ``row_key``), ``doc_id``, ``n_words``, ``n_hit`` (words inside a shared passage),
    ``items`` (the sorted ids, as strings, of the items found) and ``contaminated``: true when some word
    is hit and at least one word in ``WORD_SHARE`` is. Each text is judged by its own hits, whatever its id.
    """
    texts = docs.select(row_key(id_col, text_col).alias("key"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    passages = find_passages(texts, benchmark, "key", "text", item_col, item_text_col)
    covered = F.aggregate(
        F.sort_array("runs"), F.struct(F.lit(0).alias("n"), F.lit(-1).alias("upto")),
        lambda s, r: F.struct((s["n"] + F.greatest(r["last"] - F.greatest(s["upto"], r["first"] - 1), F.lit(0))).alias("n"),
                              F.greatest(s["upto"], r["last"]).alias("upto")), lambda s: s["n"])
    hits = (passages.groupBy(F.col("doc_id").alias("hit_key"))
            .agg(F.collect_set(F.struct("first", "last")).alias("runs"),
                 F.sort_array(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit("")))).alias("items"))
            .select("hit_key", covered.cast("long").alias("n_hit"), "items"))
    sizes = texts.select("key", "doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return sizes.join(save(hits, "passages"), F.col("key") == F.col("hit_key"), "left").select(
        "key", "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (WORD_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of all documents by all benchmark items, with a digest of the items found."""
    found = contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
