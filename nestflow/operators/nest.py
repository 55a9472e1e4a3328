"""Nesting one branch of a document: scope, attach lookups, collect distinct structs per owner.

Each branch is aggregated on its own and only then joined to the root (eager aggregation):
joining sibling branches first would multiply their rows per owner before the distinct step,
while nesting them separately costs the sum of their sizes. The branch aggregates come out
hash-partitioned on the owner key, so joining them to the root needs no further shuffle.

A branch is written as one Spark SQL statement over the tables' DataFrames, generated from the
declarative :mod:`nestflow.spec`, so building the plan takes a handful of calls into Spark
instead of one per column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nestflow.spec import Attach, Branch, Document


def scope(df: DataFrame, column: str, keys: DataFrame | None) -> DataFrame:
    """Keep the rows whose ``column`` is one of ``keys.account_id`` (a semi join; nulls never match)."""
    if keys is None:
        return df
    return df.join(keys, df[column] == keys["account_id"], "left_semi")


def _c(name: str) -> str:
    return f"`{name}`"


def _ref(ref: str) -> str:
    alias, column = ref.split(".", 1)
    return f"{alias}.{_c(column)}"


def _in_keys(column: str) -> str:
    return f"{_c(column)} IN (SELECT account_id FROM {{keys}})"


def _attachment_sql(att: Attach, keyed: bool, small: bool) -> str:
    """The deduplicated rows of one attachment, as a subquery.

    A small (size-checked, broadcast) side is simply made distinct. A large one is grouped on its
    join key, collecting its distinct rows map-side: one shuffle, already partitioned for the
    join, where a plain DISTINCT would shuffle on every column and then on the key again.
    """
    cols = ", ".join(_c(c) for c in att.columns)
    where = f"{_c(att.key)} IS NOT NULL"
    if att.owned and keyed:
        where += " AND " + _in_keys(att.key)
    src = f"SELECT {cols} FROM {{att_{att.alias}}} WHERE {where}"
    if small:
        return f"SELECT DISTINCT * FROM ({src})"
    rest = [c for c in att.columns if c != att.key]
    if not rest:
        return f"SELECT DISTINCT * FROM ({src})"
    return (f"SELECT {_c(att.key)}, inline(_rows) FROM (SELECT {_c(att.key)}, "
            f"collect_set(struct({', '.join(_c(c) for c in rest)})) AS _rows FROM ({src}) GROUP BY {_c(att.key)})")


def branch_from_sql(branch: Branch, keyed: bool, with_parent: bool, broadcast) -> tuple[str, str]:
    """``(hint, FROM clause)`` of a branch: base rows, scoping, parent requirement, attachments."""
    owner = f"base.{_c(branch.owner_key)}"
    cols = ", ".join(_c(c) for c in branch.columns)
    where = f"{_c(branch.owner_key)} IS NOT NULL"
    if keyed:
        where += " AND " + _in_keys(branch.owner_key)
    sql = f"(SELECT {cols} FROM {{base_t}} WHERE {where}) base"
    if with_parent and branch.requires is not None:
        pcol = _c(branch.requires[1])
        pwhere = f" WHERE {_in_keys(branch.requires[1])}" if keyed else ""
        sql += f"\n  LEFT SEMI JOIN (SELECT {pcol} AS _parent FROM {{parent_t}}{pwhere}) par ON {owner} = par._parent"
    small = []
    for att in branch.attach:
        is_small = att.table in broadcast
        if is_small:
            small.append(att.alias)
        sql += (f"\n  LEFT JOIN ({_attachment_sql(att, keyed, is_small)}) {att.alias} "
                f"ON {att.alias}.{_c(att.key)} = {_ref(att.ref)}")
    hint = f"/*+ BROADCAST({', '.join(small)}) */ " if small else ""
    return hint, sql


def branch_frames(tables, branch: Branch, keys: DataFrame | None) -> dict:
    frames = {"base_t": tables[branch.table]}
    for att in branch.attach:
        frames[f"att_{att.alias}"] = tables[att.table]
    if branch.requires is not None:
        frames["parent_t"] = tables[branch.requires[0]]
    if keys is not None:
        frames["keys"] = keys
    return frames


def branch_rows(tables, branch: Branch, keys: DataFrame | None = None, broadcast=frozenset(),
                with_parent: bool = True) -> DataFrame:
    """The flat rows of one branch: base rows of requested owners with their attachments left-joined.

    Columns are named ``<alias>__<column>`` (the base table's alias is ``base``). ``broadcast``
    names attachment tables already known to be small enough to ship to every task.
    """
    hint, from_sql = branch_from_sql(branch, keys is not None, with_parent, broadcast)
    cols = [f"base.{_c(c)} AS {_c('base__' + c)}" for c in branch.columns]
    for att in branch.attach:
        cols += [f"{att.alias}.{_c(c)} AS {_c(att.alias + '__' + c)}" for c in att.columns]
    frames = branch_frames(tables, branch, keys)
    spark = frames["base_t"].sparkSession
    return spark.sql(f"SELECT {hint}{', '.join(cols)}\nFROM {from_sql}", **frames)


def element_sql(branch: Branch) -> str:
    """The branch's element: ``named_struct`` of its fields in output order."""
    return "named_struct(" + ", ".join(f"'{name}', {_ref(ref)}" for name, ref in branch.fields) + ")"


def nested_branch(tables, branch: Branch, keys: DataFrame | None = None, broadcast=frozenset(),
                  key_name: str = "account_id") -> DataFrame:
    """One row per owner with the sorted distinct structs of its rows, parent requirement applied.

    ``collect_set`` combines map-side, so repeated rows and hot owners are reduced before the
    shuffle; sorting (field by field, nulls first) makes the array reproducible. Without a key
    list the parent requirement is applied after aggregating, so an owner holding a large share
    of the rows never sends them all through one join task; with keys, the tables are already
    cut down to the requested owners and the requirement is applied first.
    """
    keyed = keys is not None
    late_parent = branch.requires is not None and not keyed
    hint, from_sql = branch_from_sql(branch, keyed, not late_parent, broadcast)
    owner = f"base.{_c(branch.owner_key)}"
    sql = (f"SELECT {hint}{owner} AS {_c(key_name)}, sort_array(collect_set({element_sql(branch)})) "
           f"AS {_c(branch.name)}\nFROM {from_sql}\nGROUP BY {owner}")
    if late_parent:
        sql = (f"SELECT n.* FROM ({sql}) n LEFT SEMI JOIN "
               f"(SELECT {_c(branch.requires[1])} AS _parent FROM {{parent_t}}) par ON n.{_c(key_name)} = par._parent")
    frames = branch_frames(tables, branch, keys)
    return frames["base_t"].sparkSession.sql(sql, **frames)


def _field_types(tables, branch: Branch) -> list[tuple[str, str]]:
    """``(field, SQL type)`` of every element field, from the schemas of the tables it reads."""
    aliases = {"base": branch.table, **{a.alias: a.table for a in branch.attach}}
    out = []
    for name, ref in branch.fields:
        alias, column = ref.split(".", 1)
        out.append((name, tables[aliases[alias]].schema[column].dataType.simpleString()))
    return out


def empty_element_sql(tables, branch: Branch) -> str:
    """A struct of the element's type with every field null: the only element of an absent branch."""
    return "named_struct(" + ", ".join(f"'{n}', CAST(NULL AS {t})" for n, t in _field_types(tables, branch)) + ")"


def assemble(tables, document: Document, branches, keys: DataFrame | None = None,
             broadcast=frozenset(), empty_as_null_struct: bool = True) -> DataFrame:
    """Join the nested branches to the root: one row per root key, absent branches filled.

    An absent branch becomes a one-element array holding the all-null struct, as a left join
    followed by collection would produce; ``empty_as_null_struct=False`` gives ``[]`` instead.
    A branch based on the root table itself already has a row per root key and serves as root.
    """
    key = _c(document.key_name)
    frames, joins, cols = {}, [], [f"r.{key}"]
    first = branches[0]
    if first.table == document.root and first.owner_key == document.root_key:
        frames["root_t"] = nested_branch(tables, first, keys, broadcast, document.key_name)
        root_sql = "{root_t} r"
        rest = branches[1:]
        cols.append(f"r.{_c(first.name)}")
    else:
        frames["root_t"] = tables[document.root]
        where = f"{_c(document.root_key)} IS NOT NULL"
        if keys is not None:
            frames["keys"] = keys
            where += " AND " + _in_keys(document.root_key)
        root_sql = f"(SELECT {_c(document.root_key)} AS {key} FROM {{root_t}} WHERE {where}) r"
        rest = branches
    for i, b in enumerate(rest):
        frames[f"b{i}"] = nested_branch(tables, b, keys, broadcast, document.key_name)
        joins.append(f"LEFT JOIN {{b{i}}} b{i} ON b{i}.{key} = r.{key}")
        empty = f"array({empty_element_sql(tables, b)})" if empty_as_null_struct else "array()"
        cols.append(f"coalesce(b{i}.{_c(b.name)}, {empty}) AS {_c(b.name)}")
    spark = frames["root_t"].sparkSession
    return spark.sql(f"SELECT {', '.join(cols)}\nFROM {root_sql}\n" + "\n".join(joins), **frames)
