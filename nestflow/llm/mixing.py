"""Mix sources to target weights under a token budget.

Sources form a tree, such as domain, language, source. The budget runs down the tree: the children of
a node share its budget by weight. A child that has too few tokens, even when repeated, takes what it
has, and its siblings share the rest by weight. Only what all of them can't take is left to the level
above. Each leaf then reads its documents in a seeded order that is new in each epoch, whole epochs
first and a prefix of the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.llm.tables import cut_at_budget, position, read, save

MAX_EPOCHS = 4
SEED = 17

# The mix for web-scale text: kinds of source, and weights by path in the tree (1 where none is named).
DOMAINS = {"src0": "crawl", "src1": "books", "src2": "books", "src3": "reference", "src4": "reference", "src5": "reference"}
OTHER_DOMAIN = "forums"
WEIGHTS = {("crawl",): 4.0, ("books",): 2.0, ("reference",): 3.0, ("forums",): 3.0,
           **{(domain, "en"): 3.0 for domain in ("crawl", "books", "reference", "forums")}}
SHARE = 0.5


def node_weight(path: Column, weights: dict[tuple[str, ...], float]) -> Column:
    if not weights:
        return F.lit(1.0)
    known = F.create_map(*(x for names, w in weights.items() for x in (F.lit("\n".join(names)), F.lit(float(w)))))
    return F.coalesce(F.try_element_at(known, F.array_join(path, "\n")), F.lit(1.0))


def leaf_budgets(leaves: DataFrame, depth: int, weights: dict[tuple[str, ...], float], total: float,
                 max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Each leaf with its ``budget`` in tokens. ``leaves`` has ``path`` (names from the root), ``tokens`` and ``items``.

    Nodes of weight 0 get nothing. The budgets add up to ``total`` or to all that can be read in ``max_epochs``.
    """
    allowed = F.lit(True)
    for level in range(1, depth + 1):
        allowed = allowed & (node_weight(F.slice("path", 1, level), weights) > 0)
    usable = leaves.where(allowed & (F.col("tokens") > 0)).withColumn("room", F.col("tokens") * float(max_epochs))
    budgets = usable.groupBy(F.slice("path", 1, 0).alias("parent")).agg(F.least(F.lit(float(total)), F.sum("room")).alias("budget"))
    for level in range(1, depth + 1):
        children = (usable.groupBy(F.slice("path", 1, level).alias("node")).agg(F.sum("room").alias("room"))
                    .withColumn("parent", F.slice("node", 1, level - 1)).withColumn("weight", node_weight(F.col("node"), weights))
                    .join(budgets, "parent"))
        # From the scarcest child on: the rate per weight if all children before it take all they have.
        # The highest rate is the one at which the whole budget is spent.
        siblings = Window.partitionBy("parent").orderBy(F.col("room") / F.col("weight"), "node")
        before = F.coalesce(F.sum("room").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        still = F.sum("weight").over(siblings.rowsBetween(0, Window.unboundedFollowing))
        rated = children.withColumn("rate", (F.col("budget") - before) / still)
        highest = F.max("rate").over(Window.partitionBy("parent"))
        budgets = rated.select(F.col("node").alias("parent"), F.least("room", F.col("weight") * highest).alias("budget"))
    return usable.join(budgets.withColumnRenamed("parent", "path"), "path").select("path", "tokens", "items", "budget")


def mix(docs: DataFrame, levels: list[Column], weights: dict[tuple[str, ...], float], share: float = SHARE,
        max_epochs: int = MAX_EPOCHS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chosen documents with all their columns, and ``epochs``: how often each is read.

    ``levels`` names each document's nodes from the top of the tree; null counts as the empty name.
    The budget is ``share`` of all words. A leaf stops with the document that reaches its budget, so it
    may pass it by less than one document. Equal rows are chosen alike. A leaf without any words is
    left out. A column that is already called ``epochs`` is replaced.
    """
    path = F.array(*(F.coalesce(level.cast("string"), F.lit("")) for level in levels))
    tokens = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit("\\S+")).cast("long")
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    items = save(docs.select(path.alias("path"), tokens.alias("amount"), key.alias("key")), "mixed-items")
    leaves = save(items.groupBy("path").agg(F.sum("amount").alias("tokens"), F.count(F.lit(1)).alias("items")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    planned = save(leaf_budgets(leaves, len(levels), weights, share * total, max_epochs)
                   .withColumn("whole", F.floor(F.col("budget") / F.col("tokens")))
                   .select(F.col("path").alias("grp"), "whole", "items",
                           (F.col("budget") - F.col("whole") * F.col("tokens")).alias("budget")), "leaf-budgets")

    def place(key_col: str) -> Column:
        return position(F.col("whole"), F.col(key_col), seed=seed)       # the epoch number gives each epoch its order

    ordered = items.join(planned.select("grp", "whole"), items.path == planned.grp).select("grp", place("key").alias("pos"), "amount")
    cuts = cut_at_budget(ordered, planned.select("grp", "budget", "items"))
    plan = save(planned.select("grp", "whole").join(cuts, "grp", "left"), "leaf-cuts")
    rows = docs.drop("epochs").select(F.struct("*").alias("row"), path.alias("grp"), key.alias("key"))
    epochs = F.col("whole") + F.when(place("key") <= F.col("cut"), 1).otherwise(0)
    return rows.join(plan, "grp").select("row.*", epochs.cast("int").alias("epochs")).where("epochs > 0")


def mix_sources(docs: DataFrame) -> DataFrame:
    """Documents mixed by domain, language and source, with the weights above."""
    domain = F.coalesce(F.try_element_at(F.create_map(*(F.lit(x) for pair in DOMAINS.items() for x in pair)), F.col("source")),
                        F.lit(OTHER_DOMAIN))
    return mix(docs, [domain, F.col("lang"), F.col("source")], WEIGHTS)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the mix reads, and how often."""
    return mix_sources(read(spark, root, "documents")).select("doc_id", "lang", "source", "epochs")
