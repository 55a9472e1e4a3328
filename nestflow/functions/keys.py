"""Which column of a change row names its account."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestflow.config import ACCOUNT_KEY_COLUMN


def key_by_source(mapping: dict, sources=None, source_col: str = "source") -> Column:
    """``CASE source WHEN s THEN <its key column> ... END``; null for unlisted sources."""
    expr = None
    for source, column in mapping.items():
        if sources is not None and source not in sources:
            continue
        cond = F.col(source_col) == F.lit(source)
        expr = F.when(cond, F.col(column)) if expr is None else expr.when(cond, F.col(column))
    return F.lit(None).cast("string") if expr is None else expr


def account_key(sources=None) -> Column:
    """The account a change row belongs to: ``accountId``, ``account_id`` for links, ``id`` for the root."""
    return key_by_source(ACCOUNT_KEY_COLUMN, sources)
