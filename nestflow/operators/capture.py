"""Change capture and change-log replay for keyed tables.

``capture`` derives change-feed rows from two snapshots; ``latest_images`` rebuilds a table's
state (optionally as of a version) from its change log; ``net_changes`` collapses a version
range to one net change per key. All of them aggregate per key only, so they scale with the
number of keys and never sort a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def capture(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Insert, delete and update pre/post-image rows that turn ``old`` into ``new``.

    Both inputs hold the same columns and at most one row per key. A key only in ``new`` is an
    insert, only in ``old`` a delete; a key in both whose rows differ in any column (null equal
    to null) gives a pre-image and a post-image; identical rows give nothing.
    """
    cols = old.columns
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_in_old"))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_in_new"))
    j = o.join(n, o[f"o_{key}"] == n[f"n_{key}"], "full")
    in_old, in_new = F.col("_in_old").isNotNull(), F.col("_in_new").isNotNull()
    same = None
    for c in cols:
        eq = F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
        same = eq if same is None else (same & eq)

    def image(prefix, kind):
        return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in cols], F.lit(kind).alias("_change_type"))

    changes = F.array(
        F.when(in_new & ~in_old, image("n_", "insert")),
        F.when(in_old & ~in_new, image("o_", "delete")),
        F.when(in_old & in_new & ~same, image("o_", "update_preimage")),
        F.when(in_old & in_new & ~same, image("n_", "update_postimage")),
    )
    return (j.select(F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("_c"))
            .select("_c.*"))


def latest_images(changes: DataFrame, key: str, image_cols, as_of: int | None = None) -> DataFrame:
    """State of a keyed table rebuilt from its change rows, as of ``as_of`` (or the newest).

    Per key, only rows at its highest version count: a delete there removes the key, otherwise
    the greatest image (column by column, nulls first) wins. Pre-images are ignored.
    """
    rows = changes.where(F.col(key).isNotNull() & (F.col("_change_type") != "update_preimage"))
    if as_of is not None:
        rows = rows.where(F.col("_commit_version") <= F.lit(as_of))
    # the greatest struct is the highest version, then a delete if there is one, then the greatest image
    last = rows.groupBy(key).agg(F.max(F.struct(
        F.col("_commit_version").alias("v"),
        (F.col("_change_type") == "delete").alias("d"),
        F.struct(*[F.col(c) for c in image_cols]).alias("img"))).alias("_m"))
    return (last.where(~F.col("_m.d"))
            .select(*[F.col(f"_m.img.{c}").alias(c) for c in image_cols],
                    F.col("_m.v").cast("bigint").alias("last_version")))


def state_history(changes: DataFrame, key: str, image_cols) -> DataFrame:
    """Every state each key had, with the versions between which it held.

    A version's state is deleted if it has a delete row, else its greatest image, by the same rule as
    :func:`latest_images`. A state equal to the one before continues it. ``valid_from`` is the version that began
    the state, ``valid_to`` the one that ended it, or null. Deleted states have no row of their own.
    """
    rows = changes.where(F.col(key).isNotNull() & (F.col("_change_type") != "update_preimage"))
    # One row per key and version, combined before the shuffle: a key has at most as many as there are commits.
    states = rows.groupBy(key, "_commit_version").agg(F.max(F.struct(
        (F.col("_change_type") == "delete").alias("gone"),
        F.struct(*[F.col(c) for c in image_cols]).alias("image"))).alias("_s"))
    states = states.select(key, F.col("_commit_version").alias("valid_from"), F.when(~F.col("_s.gone"), F.col("_s.image")).alias("_image"))
    order = Window.partitionBy(key).orderBy("valid_from")
    begun = states.withColumn("_same", F.col("_image").eqNullSafe(F.lag("_image").over(order))).where(~F.col("_same"))
    return (begun.withColumn("valid_to", F.lead("valid_from").over(order)).where(F.col("_image").isNotNull())
            .select(*[F.col(f"_image.{c}").alias(c) for c in image_cols], "valid_from", "valid_to"))


def net_changes(changes: DataFrame, key: str, image_cols) -> DataFrame:
    """One net change per key over the given change rows, as a downstream copy would apply them.

    A version's kind is delete if it has a delete row, else update if it has an update image,
    else insert. Insert then delete cancels out; a first insert stays an insert; a last delete
    stays a delete; anything else is an update. The image comes from the last version's rows of
    its kind, pre-images ignored, greatest column by column.
    """
    rows = changes.where(F.col(key).isNotNull())
    t = F.col("_change_type")
    img = F.struct(*[F.col(c) for c in image_cols])
    per_version = rows.groupBy(key, "_commit_version").agg(
        F.max((t == "delete").cast("int")).alias("_has_delete"),
        F.max(t.isin("update_preimage", "update_postimage").cast("int")).alias("_has_update"),
        F.max(F.when(t == "delete", img)).alias("_del_img"),
        F.max(F.when(t == "update_postimage", img)).alias("_upd_img"),
        F.max(F.when(t == "insert", img)).alias("_ins_img"))
    kind = (F.when(F.col("_has_delete") == 1, F.lit("delete"))
            .when(F.col("_has_update") == 1, F.lit("update")).otherwise(F.lit("insert")))
    image = (F.when(F.col("_has_delete") == 1, F.col("_del_img"))
             .when(F.col("_has_update") == 1, F.col("_upd_img")).otherwise(F.col("_ins_img")))
    per_key = (per_version.select(key, "_commit_version", kind.alias("kind"), image.alias("img"))
               .groupBy(key).agg(
                   F.min(F.struct("_commit_version", "kind")).alias("_first"),
                   F.max(F.struct("_commit_version", "kind", "img")).alias("_last")))
    first, last = F.col("_first.kind"), F.col("_last.kind")
    net = (F.when((first == "insert") & (last == "delete"), F.lit(None))
           .when(first == "insert", F.lit("insert"))
           .when(last == "delete", F.lit("delete")).otherwise(F.lit("update")))
    return (per_key.select(F.col(key), net.alias("net_change"),
                           *[F.col(f"_last.img.{c}").alias(c) for c in image_cols if c != key],
                           F.col("_last._commit_version").cast("bigint").alias("last_version"))
            .where(F.col("net_change").isNotNull()))
