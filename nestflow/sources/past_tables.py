"""The source tables as they stood at an earlier moment, rebuilt from their change log."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.operators.capture import latest_images
from nestflow.sources.tables import TableSet
from nestflow.sources.written import save

# Key and columns of the logged tables.
IMAGES = {
    "account": ("id", ("id", "status", "operationType")),
    "account_type": ("accountId", ("accountId", "type")),
    "individual": ("accountId", ("accountId", "firstName", "lastName", "primaryProfessionId")),
    "individual_course_or_training": ("id", ("id", "accountId", "courseId", "operationType")),
    "individual_education": ("id", ("id", "accountId", "degreeId", "universityId", "operationType")),
    "individual_experience": ("id", ("id", "accountId", "companyId", "employmentTypeId", "positionId", "operationType")),
    "tags": ("id", ("id", "name", "deleted_at", "operationType")),
    "companies": ("id", ("id", "name", "status", "operationType")),
}


def first_later_versions(changes: DataFrame, moment: str) -> dict[str, int]:
    """Each source's first version committed after the moment, if it has one.

    Commit times can run backwards. Only what comes before that version is a state the source really was in by then.
    """
    commits = changes.groupBy("source", "_commit_version").agg(F.min("_commit_timestamp").alias("at"))
    rows = commits.where(F.col("at") > F.lit(moment).cast("timestamp")).groupBy("source").agg(F.min("_commit_version").alias("v"))
    return {r["source"]: r["v"] for r in rows.collect()}                # at most one row per source


def latest_links(changes: DataFrame) -> DataFrame:
    """The account-to-tag links: pairs whose rows at their highest version hold an insert or a post-image."""
    there = F.col("_change_type").isin("insert", "update_postimage")
    last = changes.groupBy("account_id", "tag_id").agg(F.max(F.struct("_commit_version", there.alias("there"))).alias("_l"))
    return last.where("_l.there").select("account_id", "tag_id")


@dataclass
class PastTables(TableSet):
    """The tables at ``moment`` (UTC). Lookups that the change log doesn't cover are the current ones."""

    moment: str = ""
    _later: dict | None = field(default=None, repr=False)

    def changes(self, source: str) -> DataFrame:
        log = super().table("change_feed")
        if self._later is None:
            self._later = first_later_versions(log, self.moment)
        rows = log.where(F.col("source") == source)
        return rows.where(F.col("_commit_version") < self._later[source]) if source in self._later else rows

    def table(self, name: str) -> DataFrame:
        key = f"past {name}"
        if key not in self._cache:
            if name == "user_tag":
                self._cache[key] = save(latest_links(self.changes(name)), name)
            elif name == "lookups":
                others = super().table(name).where("lookup <> 'companies'")
                companies = latest_images(self.changes("companies"), *IMAGES["companies"]).drop("last_version")
                self._cache[key] = save(others.unionByName(companies.withColumn("lookup", F.lit("companies"))), name)
            elif name in IMAGES and name != "companies":
                self._cache[key] = save(latest_images(self.changes(name), *IMAGES[name]).drop("last_version"), name)
            else:
                return super().table(name)
        return self._cache[key]
