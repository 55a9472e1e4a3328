"""JSON envelopes: keyed messages and typed empty structs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# JSON layout of every message: nulls left out, timestamps in UTC cut to milliseconds.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def json_value(col: Column) -> Column:
    """Compact JSON text of a struct column."""
    return F.to_json(col, JSON_OPTIONS)


def keyed_message(df: DataFrame, key: str) -> DataFrame:
    """``key`` as text plus a JSON object of every other column, in column order."""
    rest = [c for c in df.columns if c != key]
    return df.select(F.col(key).cast("string").alias("key"),
                     json_value(F.struct(*[F.col(c) for c in rest])).alias("value"))


def null_struct(schema: StructType) -> Column:
    """A struct of the given type whose fields are all null (an empty branch's only element)."""
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def utf8_length(col: Column) -> Column:
    """Byte length of text in UTF-8."""
    return F.octet_length(col)
