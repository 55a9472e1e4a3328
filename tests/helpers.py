"""Shared test helpers: row normalisation, DuckDB views and small hand-written tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

TABLES = ("account", "account_type", "individual", "individual_course_or_training", "individual_education",
          "individual_experience", "user_tag", "professions", "tags", "lookups", "change_feed", "feed_cursor")

SCHEMAS = {
    "account": "id string, status string, operationType string",
    "account_type": "accountId string, type string",
    "individual": "accountId string, firstName string, lastName string, primaryProfessionId string",
    "individual_course_or_training": "id string, accountId string, courseId string, operationType string",
    "individual_education": "id string, accountId string, degreeId string, universityId string, operationType string",
    "individual_experience": ("id string, accountId string, companyId string, employmentTypeId string, "
                              "positionId string, operationType string"),
    "user_tag": "account_id string, tag_id string",
    "professions": "id string, name string",
    "tags": "id string, name string, deleted_at timestamp, operationType string",
    "lookups": "id string, lookup string, name string, status string, operationType string",
    "change_feed": ("source string, _commit_version bigint, _commit_timestamp timestamp, _change_type string, "
                    "id string, accountId string, account_id string, tag_id string, firstName string, "
                    "lastName string, primaryProfessionId string, courseId string, degreeId string, "
                    "universityId string, companyId string, employmentTypeId string, positionId string, "
                    "name string, status string, type string, deleted_at timestamp, operationType string"),
    "feed_cursor": "batch_id bigint, source string, version bigint, committed_at timestamp",
}

CHANGE_COLUMNS = [c.split()[0] for c in SCHEMAS["change_feed"].split(", ")]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "timestamp": pa.timestamp("us", tz="UTC")}


def arrow_schema(name: str) -> pa.Schema:
    return pa.schema([(c.split()[0], _ARROW_TYPES[c.split()[1]]) for c in SCHEMAS[name].split(", ")])


def write_tables(spark, folder: str, rows: dict) -> str:
    """Write every table (empty unless given rows) as the file ``<folder>/<name>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    for name in TABLES:
        data = rows.get(name, [])
        schema = arrow_schema(name)
        columns = list(zip(*data)) if data else [[] for _ in schema]
        table = pa.table([pa.array(list(col), type=f.type) for col, f in zip(columns, schema)], schema=schema)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder


T0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def change_row(source, version, change_type="insert", ts=None, **cols):
    row = {c: None for c in CHANGE_COLUMNS}
    row.update(source=source, _commit_version=version, _change_type=change_type,
               _commit_timestamp=ts or (T0 + dt.timedelta(hours=version)))
    row.update(cols)
    return tuple(row[c] for c in CHANGE_COLUMNS)


def land_changes(folder: str, name: str, rows: list) -> None:
    """Add one file of change rows to a folder, as a change feed lands them."""
    os.makedirs(folder, exist_ok=True)
    schema = arrow_schema("change_feed")
    pq.write_table(pa.table([pa.array(list(c), type=f.type) for c, f in zip(zip(*rows), schema)], schema=schema),
                   f"{folder}/{name}.parquet")
