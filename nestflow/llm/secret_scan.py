"""Find and mask credentials in texts: known formats, and strings whose characters look random.

Known formats are found by pattern. Beside them, every long unbroken string is a candidate. Its
character class (hexadecimal digits, letters only, or mixed) sets how random it must look: a window
slides over the string, and the Shannon entropy of the characters inside is kept up to date from the
counts of the one character that enters and the one that leaves. Long words reach the entropy of random
letters too, but most of their letter pairs are common ones. Placeholders and plain counting sequences are
cut out of a candidate, and what is left must look random by itself. UUIDs and names made of words are
not reported for their entropy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.columns import bind, spans
from nestflow.llm.tables import read

# Kind, pattern, and the pattern's group with the least length it must have.
FORMATS = (
    ("assign", "(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
PIECE = 100          # characters by which long strings are cut before the window slides
LETTERS = "^(?:[A-Z]?[a-z]+|[A-Z]+)$"
# Character class, the pattern of its strings, and the entropy in bits from which a window looks random:
# about 98% of the class's random strings of WINDOW characters reach it. The first class that fits counts.
CLASSES = (
    ("hex", "^(?:[0-9a-f]+|[0-9A-F]+)$", 3.0),
    ("letters", LETTERS, 3.3),
    ("mixed", "", 3.7),
)
# The 200 commonest letter pairs of English, which also make up most of other languages' words in Latin letters.
# Words have about 90% of their pairs from here, random letters 30%.
COMMON_PAIRS = (
    "(?=a[bcdgilmnprstuy]|b[aeilou]|c[acehiklortu]|d[adeiosu]|e[acdefglmnpqrstvx]|f[aefioru]|g[einrs]|h[aeio]"
    "|i[abcdefglmnoprstvz]|k[e]|l[adeilostuy]|m[abeimop]|n[acdefgiostuv]|o[bcdlmnoprstuvw]|p[aeiloprtu]|q[u]"
    "|r[acdegimnorstuy]|s[acehilopstu]|t[aehilorstuy]|u[abceilmnprst]|v[aei]|w[aehio]|x[t]|y[p]|z[e])")
WORD_PAIRS = 0.6     # share of common pairs from which letters read like words
SEPARATORS = "[/_=+-]+"
# Parts between separators that are no secrets, with the separators after them.
PLACEHOLDERS = "(?i)(?<![a-z0-9])[a-z0-9]*(?:example|placeholder|changeme|0123456789|abcdefghij|your(?=[-_]))[a-z0-9]*[/_=+-]*"
# Strings that look random but are no secrets.
ALLOWED = (
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",     # UUID
    "^[a-z]+[-_/][a-z/_-]+$",                                    # names and paths made of words
)
MASK = "[SECRET]"


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of the string.

    Long strings are cut into pieces that overlap by a window less one character, so every window lies whole in
    one piece and the time grows with the string's length. A string shorter than the window counts as one window.
    """
    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n)).otherwise(F.lit(0.0))

    def count(part: Column, character: Column) -> Column:
        return (F.length(part) - F.length(F.replace(part, character, F.lit("")))).cast("double")

    def step(t: Column):
        def slide(state, i):
            start = F.greatest(i - window, F.lit(1))
            inside = F.substring(t, start, i - start)              # the characters before i
            leaving = F.when(i > window, F.substring(t, start, F.lit(1))).otherwise(F.lit(""))
            entering = F.substring(t, i, F.lit(1))
            gone = F.when(i > window, count(inside, leaving)).otherwise(F.lit(0.0))
            here = count(inside, entering) - F.when(leaving == entering, 1.0).otherwise(0.0)
            total = state["total"] - weight(gone) + weight(gone - 1) + weight(here + 1) - weight(here)
            size = F.least(i, F.lit(window)).cast("double")
            full = (i >= window) | (i == F.length(t))
            return F.struct(total.alias("total"), F.when(full, F.greatest(
                state["most"], F.log2(size) - total / size)).otherwise(state["most"]).alias("most"))
        return slide

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("most"))

    def highest(t: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.length(t)), start, step(t), lambda s: s["most"])

    def pieces(t: Column) -> Column:
        overlapping = F.regexp_extract_all(t, F.lit(f"(?s)(?=(.{{1,{PIECE + window - 1}}})).{{1,{PIECE}}}"), F.lit(1))
        return F.filter(overlapping, lambda piece, i: (i == 0) | (F.length(piece) >= window))

    return bind(text, lambda t: F.coalesce(F.array_max(F.transform(pieces(t), highest)), F.lit(0.0)))


def reads_like_words(text: Column) -> Column:
    """Whether a string is letters only, in an order that words have."""
    common = F.regexp_count(F.lower(text), F.lit(COMMON_PAIRS))
    return text.rlike(LETTERS) & (common >= WORD_PAIRS * (F.length(text) - 1))


def is_random(text: Column) -> Column:
    least = F.lit(CLASSES[-1][2])
    for _, pattern, bits in reversed(CLASSES[:-1]):
        least = F.when(text.rlike(pattern), bits).otherwise(least)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    return ~allowed & ~reads_like_words(text) & (highest_entropy(text) >= least)


def looks_random(text: Column) -> Column:
    """Whether a stretch of the string without placeholders looks random, or a part of it between separators."""
    stretches = F.split(text, PLACEHOLDERS)
    parts = F.flatten(F.transform(stretches, lambda s: F.split(s, SEPARATORS)))
    return F.exists(F.filter(F.array_union(stretches, parts), lambda s: F.length(s) >= WINDOW), is_random)


def secrets(text: Column) -> Column:
    """All secrets of a text as an array of ``(first, rank, last, kind)``, by start and then by kind.

    Positions count code points from 0, ``last`` is exclusive. Spans of different kinds may overlap.
    """
    def of_kind(found: Column, rank: int, kind: str) -> Column:
        return F.transform(found, lambda s: F.struct(
            s["first"].alias("first"), F.lit(rank).alias("rank"), s["last"].alias("last"), F.lit(kind).alias("kind")))

    def all_kinds(t: Column) -> Column:
        parts = [of_kind(spans(t, pattern, lambda hit, p=pattern, g=group, n=least: F.length(F.regexp_extract(hit, p, g)) >= n),
                         rank, kind) for rank, (kind, pattern, group, least) in enumerate(FORMATS)]
        parts.append(of_kind(spans(t, CANDIDATE, looks_random), len(FORMATS), "entropy"))
        return F.array_sort(F.concat(*parts))

    return bind(F.coalesce(text, F.lit("")), all_kinds)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets`` of every row; null and empty texts have none. Repeated rows stay repeated."""
    return docs.select(F.col(id_col).alias("doc_id"), secrets(F.col(text_col)).alias("secrets"))


def mask_secrets(text: Column) -> Column:
    """The text with every secret replaced by ``MASK``; overlapping secrets get one mask. Null stays null."""
    def rebuilt(t: Column, found: Column) -> Column:
        def step(state, s):
            apart = s["first"] >= state["at"]
            text_before = F.substring(t, state["at"] + 1, s["first"] - state["at"])
            return F.struct(F.greatest(state["at"], s["last"]).alias("at"),
                            F.when(apart, F.concat(state["out"], text_before, F.lit(MASK))).otherwise(state["out"]).alias("out"))
        return F.aggregate(found, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                           lambda s: F.concat(s["out"], F.substring(t, s["at"] + 1, F.length(t))))

    return bind(text, lambda t: bind(secrets(t), lambda found: F.when(F.size(found) > 0, rebuilt(t, found)).otherwise(t)))


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document, as counts by kind, the list of spans and a digest of the known formats."""
    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")

    known = F.filter("secrets", lambda s: s["rank"] < len(FORMATS))
    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_secrets(read(spark, root, "documents"))
    return (found.select("doc_id", F.explode(F.array("secrets")).alias("secrets"))   # computed once per row
            .select("doc_id", *(count(kind) for kind, *_ in FORMATS), F.sha2(listed(known), 256).alias("base_sha256"),
                    listed(F.col("secrets")).alias("spans")))
