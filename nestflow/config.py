"""Names and settings shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# The five change feeds whose edits trigger a profile refresh, and the column naming the account
# in each of them.
POLLED_SOURCES = (
    "individual",
    "individual_course_or_training",
    "individual_education",
    "individual_experience",
    "user_tag",
)

# Account-key column per change-log source; sources not listed carry no account key.
ACCOUNT_KEY_COLUMN = {
    "individual": "accountId",
    "individual_course_or_training": "accountId",
    "individual_education": "accountId",
    "individual_experience": "accountId",
    "account_type": "accountId",
    "user_tag": "account_id",
    "account": "id",
}

# Row key per change-log source, used when validating raw change rows.
ROW_KEY_COLUMN = {**ACCOUNT_KEY_COLUMN, "companies": "id", "tags": "id"}

# Every source the change log may carry.
KNOWN_SOURCES = (
    "individual",
    "individual_course_or_training",
    "individual_education",
    "individual_experience",
    "user_tag",
    "account",
    "account_type",
    "companies",
    "tags",
)

# The six lookup kinds stored together in the ``lookups`` table.
LOOKUP_KINDS = ("courses", "universities", "degrees", "companies", "employee_types", "positions")

# The thirty table names the refresh job attaches under its storage prefix.
REGISTERED_TABLES = (
    "account", "account_type", "location_account", "profile_image", "individual",
    "individual_course_or_training", "individual_education", "individual_experience",
    "individual_language", "individual_skill", "organization", "organization_section",
    "businesses", "companies", "locations", "courses", "degrees", "employee_types",
    "help_types", "countries", "honorifics", "policies", "positions", "professions",
    "specializations", "tags", "user_tag", "universities", "states", "languages",
)

# Entity tables the profile document reads.
PROFILE_TABLES = (
    "account", "account_type", "individual", "professions", "individual_course_or_training",
    "individual_education", "individual_experience", "user_tag", "tags", "lookups",
)

DEFAULT_TOPIC = "profiles"

# Most rows of a join side that is shipped whole to every task instead of being shuffled: about
# 20 MB for id-and-name rows. Larger sides are shuffle-joined.
BROADCAST_MAX_ROWS = 200_000


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and job state.

    It is the ``spark.checkpoint.dir`` the cluster names. Only a local session without one gets a
    fresh temporary folder, so tests and notebooks work out of the box.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="nestflow-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's state (outbox, cursors, stream checkpoints)."""
    return f"{shared_folder(spark)}/nestflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so any file system works."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))

# SQL fragments used by the reference queries kept next to the jobs (DuckDB dialect).
POLLED_SQL_LIST = "('individual', 'individual_course_or_training', 'individual_education', 'individual_experience', 'user_tag')"
ACCOUNT_KEY_SQL = ("CASE WHEN source = 'user_tag' THEN account_id WHEN source = 'account' THEN id "
                   "WHEN source IN ('individual', 'individual_course_or_training', 'individual_education', "
                   "'individual_experience', 'account_type') THEN accountId END")


def sources_values_sql(sources) -> str:
    """``(VALUES ('a'), ('b')) AS p(source)`` for the given source names."""
    return "(VALUES " + ", ".join(f"('{s}')" for s in sources) + ") AS p(source)"


def saved_cursors_sql(sources=POLLED_SOURCES) -> str:
    """A ``cur`` CTE: each source's saved version (0 when unsaved) and batch id."""
    return f"""cur AS (
  SELECT p.source, coalesce(v.version, 0) AS version, v.batch_id
  FROM {sources_values_sql(sources)} LEFT JOIN (
    SELECT f.source, max(f.version) AS version, f.batch_id
    FROM feed_cursor f
    JOIN (SELECT source, max(batch_id) AS b FROM feed_cursor GROUP BY source) l
      ON f.source = l.source AND f.batch_id = l.b
    GROUP BY f.source, f.batch_id) v ON v.source = p.source)"""


POLLED_SQL_VALUES = sources_values_sql(POLLED_SOURCES)
SAVED_CURSORS_SQL = saved_cursors_sql(POLLED_SOURCES)

# Tables owned by an account: only their change rows may name accounts to refresh.
ACCOUNT_OWNED_TABLES = (
    "account", "account_type", "location_account", "profile_image", "individual",
    "individual_course_or_training", "individual_education", "individual_experience",
    "individual_language", "individual_skill", "organization", "organization_section", "user_tag",
)
