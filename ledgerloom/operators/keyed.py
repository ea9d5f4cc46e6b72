"""Keyed tables: scans, lookups, prefix joins and mutations by row key.

A keyed table is a DataFrame with a unique, non-null string row key (``rowkey``
by default), stored as Parquet range-partitioned and sorted by that key so that
Parquet statistics prune prefix scans. An absent cell is a null.

Reads return only the table's columns. Lookups and joins do not deduplicate:
a key or prefix asked for twice returns its rows twice. Mutations are pure
``(table, changes) -> table`` transforms; the caller writes the result to a
new location (see :func:`write_keyed`), never over the table it reads. A
small change set is broadcast, so a mutation scans the table without
shuffling it and keeps its key order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.versions import latest_per_key

KEY = "rowkey"

# Largest change set, by the optimizer's size estimate, that mutations broadcast.
# Above it they fall back to a shuffled full outer join. The estimate starts from compressed
# file sizes, so a set at the limit can take many times as much memory.
BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024


# ---------------------------------------------------------------- projection

def project(table: DataFrame, schema: T.StructType, key: str = KEY) -> DataFrame:
    """Project a keyed table onto a caller's schema (schema on read).

    A field named ``rowkey`` in any letter case receives the row key. Every
    other field receives the column of exactly that name, case included, cast
    to the field's type, or null when the table has no such column.
    """
    present = set(table.columns)
    cols = []
    for f in schema.fields:
        if f.name.lower() == KEY:
            src = F.col(f"`{key}`")
        elif f.name in present:
            src = F.col(f"`{f.name}`")
        else:
            src = F.lit(None)
        cols.append(src.try_cast(f.dataType).alias(f.name))
    return table.select(*cols)


def full_scan(table: DataFrame, schema: T.StructType | None = None, key: str = KEY) -> DataFrame:
    """Every row, under the caller's schema when one is given."""
    return table if schema is None else project(table, schema, key)


# ------------------------------------------------------------------ filters

@dataclass(frozen=True)
class ColumnFilter:
    """Compare one column with a value: ``column op value``.

    Comparison is typed (numbers as numbers, text exactly). By default a row
    whose cell is null, or that lacks the column, passes; ``strict`` fails it.
    """

    column: str
    op: str
    value: Any

    _OPS = {"=": "__eq__", "==": "__eq__", "!=": "__ne__", "<>": "__ne__", "<": "__lt__",
            "<=": "__le__", ">": "__gt__", ">=": "__ge__"}

    def predicate(self, table: DataFrame, strict: bool = False) -> Column:
        if self.op not in self._OPS:
            raise ValueError(f"unknown comparison {self.op!r}")
        if self.column not in table.columns:
            return F.lit(not strict)
        c = F.col(f"`{self.column}`")
        test = getattr(c, self._OPS[self.op])(F.lit(self.value))
        return test if strict else (test | c.isNull())


def filtered_scan(table: DataFrame, filters: Sequence[ColumnFilter], strict: bool = False,
                  match_all: bool = True, schema: T.StructType | None = None,
                  key: str = KEY) -> DataFrame:
    """Rows that pass all (or, with ``match_all=False``, any) of ``filters``."""
    if not filters:
        return full_scan(table, schema, key)
    preds = [f.predicate(table, strict) for f in filters]
    cond = preds[0]
    for p in preds[1:]:
        cond = (cond & p) if match_all else (cond | p)
    return full_scan(table.where(cond), schema, key)


def prefix_scan(table: DataFrame, prefix: str, schema: T.StructType | None = None,
                key: str = KEY) -> DataFrame:
    """Rows whose key starts with a literal, case-sensitive prefix.

    ``startswith`` reaches the Parquet reader as a pushed filter, and on a
    key-sorted table row-group statistics skip everything outside the prefix.
    """
    return full_scan(table.where(F.col(key).startswith(F.lit(prefix))), schema, key)


def prefix_key_scan(table: DataFrame, prefix: str, key_name: str = KEY, key: str = KEY) -> DataFrame:
    """Only the keys of :func:`prefix_scan`, as one column named ``key_name``."""
    return table.where(F.col(key).startswith(F.lit(prefix))).select(F.col(key).alias(key_name))


# ------------------------------------------------------------------ lookups

def lookup_rows(table: DataFrame, keys: DataFrame, key_col: str, key: str = KEY) -> DataFrame:
    """The table's rows whose key is requested, each once. A small request never shuffles the table."""
    wanted = keys.select(F.col(f"`{key_col}`").alias("_probe_key")).distinct()
    return table.join(wanted, F.col(f"`{key}`") == F.col("_probe_key"), "left_semi")


def lookup_keys(table: DataFrame, keys: DataFrame, key_col: str, keep_misses: bool = True,
                key: str = KEY) -> DataFrame:
    """One output row per requested key, repeats included.

    A hit returns the table's row. A miss returns an all-null row (rowkey
    included) when ``keep_misses``, else nothing. The table is first cut down to the
    requested keys, so a small request is broadcast and the table never shuffled.
    """
    probe = keys.select(F.col(f"`{key_col}`").alias("_probe_key"))
    hits = lookup_rows(table, probe, "_probe_key", key)
    joined = probe.join(hits, F.col("_probe_key") == F.col(f"`{key}`"), "left" if keep_misses else "inner")
    return joined.select(*[F.col(f"`{c}`") for c in table.columns])


# The fewest key ranges of a prefix join, and the most prefixes that are pushed down to the table's scan.
KEY_RANGES, PUSHED_PREFIXES = 64, 64


def _prefix_families(prefixes: DataFrame) -> DataFrame:
    """(prefix, family): for each different prefix, those that it starts with, itself included."""
    lengths = sorted(r[0] for r in prefixes.select(F.length("prefix")).distinct().collect())
    starts = prefixes.select("prefix", F.explode(F.expr(
        f"transform(filter(array({','.join(map(str, lengths)) or 'cast(null as int)'}), n -> n <= length(prefix)), n -> left(prefix, n))")).alias("start"))
    return starts.join(prefixes.withColumnRenamed("prefix", "start"), "start").groupBy("prefix").agg(F.collect_list("start").alias("family"))


def _range_of(key: Column, cuts: list[str]) -> Column:
    """How many of the ascending ``cuts`` are at or below a key, found through every n-th cut."""
    if not cuts:
        return F.lit(0)
    step = int(len(cuts) ** 0.5) or 1
    at_or_below = lambda some: F.size(F.filter(some, lambda cut: cut <= key))
    start = F.greatest(at_or_below(F.array(*map(F.lit, cuts[::step]))) - 1, F.lit(0)) * step
    return start + at_or_below(F.slice(F.array(*map(F.lit, cuts)), start + 1, F.lit(step)))


def rows_under_prefixes(table: DataFrame, prefixes: DataFrame, key: str = KEY) -> DataFrame:
    """(row, prefix) for every row of ``table`` and each of the different ``prefixes(prefix)`` that its key starts with.

    Table and prefixes are cut at the same keys, and a prefix goes to every range it reaches
    into. In key order, the last prefix before a row is the only one to look at: any other that
    the row starts with, that prefix starts with too. So a row moves once, whatever the number of
    prefixes and their lengths, and is repeated only for its matches. If the outermost
    prefixes are few, the scan skips all other keys.
    """
    families = _prefix_families(prefixes)
    roots = [r[0] for r in families.where("size(family) = 1").select("prefix").limit(PUSHED_PREFIXES + 1).collect()]
    if not roots:
        return table.limit(0).select(F.struct("*").alias("row"), F.lit(None).cast("string").alias("prefix"))
    k = F.col(f"`{key}`")
    if len(roots) <= PUSHED_PREFIXES:
        table = table.where(reduce(or_, [k.startswith(F.lit(r)) for r in roots]))
    ranges = max(KEY_RANGES, int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sample = table.select(k.alias("k")).where("k IS NOT NULL").orderBy(F.xxhash64("k")).limit(ranges * 16)
    cuts = [r[0] for r in sorted(sample.collect())[16::16]]
    first = lambda c: _range_of(c, cuts)
    reached = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<string>"),
                              lambda cut: (cut > F.col("prefix")) & cut.startswith(F.col("prefix"))))
    rows = table.where(k.isNotNull()).select(first(k).alias("range"), k.alias("at"), F.struct("*").alias("row"),
                                             F.lit(None).cast("array<string>").alias("family"))
    marks = families.select(F.explode(F.sequence(first(F.col("prefix")), first(F.col("prefix")) + reached)).alias("range"),
                            F.col("prefix").alias("at"), F.lit(None).cast(rows.schema["row"].dataType).alias("row"), "family")
    in_order = Window.partitionBy("range").orderBy("at", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.union(marks).withColumn("family", F.last("family", ignorenulls=True).over(in_order)).where("row IS NOT NULL")
            .select("row", F.explode(F.filter("family", lambda p: F.col("at").startswith(p))).alias("prefix")))


def prefix_join(table: DataFrame, probes: DataFrame, prefix_col: str, value_col: str | None = None,
                strict: bool = False, key: str = KEY) -> DataFrame:
    """For each probe prefix, every row whose key starts with it.

    With ``value_col``, the table column of that name must also equal the
    probe's value, or (unless ``strict``) be null. Repeated and overlapping
    probes repeat rows. Only the table's columns are returned. See
    :func:`rows_under_prefixes` for the plan.
    """
    cols = [F.col(f"`{prefix_col}`").alias("prefix")]
    if value_col is not None:
        cols.append(F.col(f"`{value_col}`").alias("value"))
    wanted = probes.select(*cols).where("prefix IS NOT NULL")
    found = rows_under_prefixes(table, wanted.select("prefix").distinct(), key).join(wanted, "prefix")
    if value_col is not None:
        stored = F.col("row").getField(value_col)
        match = stored == F.col("value")
        found = found.where(match if strict else match | stored.isNull())
    return found.select("row.*")


# ---------------------------------------------------------------- mutations

def require_keys(changes: DataFrame, key: str = KEY) -> DataFrame:
    """Fail the job on a null key instead of silently dropping the row."""
    k = F.col(key)
    return changes.withColumn(
        key, F.when(k.isNull(), F.raise_error(F.lit(f"null {key} in keyed input"))).otherwise(k))


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df``; for file scans it starts from the compressed size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _merge(table: DataFrame, changes: DataFrame, key: str, values: dict[str, Column],
           keep: Column | None, broadcast_limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Combine each stored row (struct ``o``) with its key's change record (struct ``n``).

    ``changes`` holds at most one row per key. ``values`` gives each output
    column as an expression (a Column or SQL text) over ``o.*`` and ``n.*``; ``n._hit`` is true
    where the key has a change record and null elsewhere, and ``o`` is null for
    a key the table lacks. Changed rows where ``keep`` is false are dropped.

    A change set whose estimated size is within ``broadcast_limit`` is
    broadcast: stored rows stream past it without a shuffle, and new keys are
    found by a semi join of the key column against it. A larger one is merged
    with a shuffled full outer join.
    """
    o_type = T.StructType(table.schema.fields)
    o = table.select(F.col(key).alias("_k"), F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("o"))
    n = changes.select(F.col(key).alias("_k"),
                       F.struct(*[F.col(f"`{c}`") for c in changes.columns], F.lit(True).alias("_hit")).alias("n"))
    out_cols = [F.coalesce(F.col(f"o.{key}"), F.col(f"n.{key}")).alias(key)] + [
        _expr(v).alias(c) for c, v in values.items() if c != key]
    keep_rows = F.col("n._hit").isNull() | (F.lit(True) if keep is None else _expr(keep))
    if estimated_bytes(changes) <= broadcast_limit:
        stored = o.join(F.broadcast(n), "_k", "left")
        present = table.select(F.col(key).alias("_k")).join(F.broadcast(n.select("_k")), "_k", "left_semi")
        fresh = (n.join(present, "_k", "left_anti")
                 .select("_k", F.lit(None).cast(o_type).alias("o"), "n"))
        merged = stored.select("_k", "o", "n").unionByName(fresh)
    else:
        merged = o.join(n, "_k", "full_outer")
    return merged.where(keep_rows).select(*out_cols)


def _expr(e) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def _q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ordering(order_cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


def put_merge(table: DataFrame, changes: DataFrame, value_cols: Sequence[str],
              order_cols: Sequence[str], key: str = KEY, replace_cols: Sequence[str] = (),
              broadcast_limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Put: insert new keys and merge existing ones; a null keeps the stored value.

    Per key and value column, the value of the latest change (by
    ``order_cols``) where that column is not null wins; if there is none, the
    stored value stays. ``replace_cols`` instead take the latest change's
    value, null included; rows tied on ``order_cols`` resolve to the largest
    value, so the result never depends on row order. Columns the changes
    lack survive; new keys get nulls there. Identical repeated change rows
    have no effect.
    """
    ordering = _ordering(order_cols)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(ordering, F.col(c)))).alias(c)
            for c in value_cols]
    aggs += [F.max_by(F.col(c), F.struct(ordering, F.col(c))).alias(c) for c in replace_cols]
    latest = require_keys(changes, key).groupBy(key).agg(*aggs)

    def changed(c):
        if c in replace_cols:
            return F.when(F.col("n._hit"), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))
        return F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}"))

    return _merge(table, latest, key, _values(table, [*value_cols, *replace_cols], changed), None,
                  broadcast_limit)


def _values(table: DataFrame, value_cols: Sequence[str], changed) -> dict[str, Column]:
    vals = {}
    for c in table.columns:
        vals[c] = changed(c) if c in value_cols else F.col(f"o.{c}")
    for c in value_cols:
        if c not in vals:
            vals[c] = changed(c)
    return vals


def _winners(changes: DataFrame, order_cols: Sequence[str], key: str) -> DataFrame:
    """The latest change per key by ``order_cols``; identical copies count once."""
    return latest_per_key(require_keys(changes, key), [key], order_cols)


def column_upsert(table: DataFrame, changes: DataFrame, value_cols: Sequence[str],
                  order_cols: Sequence[str], key: str = KEY,
                  broadcast_limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Upsert: the latest change per key replaces its columns, nulls included.

    A null in the change erases the stored cell. Columns the changes lack
    always survive (use :func:`row_replace` to drop them).
    """
    win = _winners(changes, order_cols, key).select(key, *value_cols)
    return _merge(table, win, key, _values(table, value_cols,
                  lambda c: F.when(F.col("n._hit"), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))),
                  None, broadcast_limit)


def row_replace(table: DataFrame, changes: DataFrame, value_cols: Sequence[str],
                order_cols: Sequence[str], key: str = KEY,
                broadcast_limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Replace whole rows: a changed key keeps only the change's columns.

    Columns the changes lack are erased (null) for every changed key.
    """
    win = _winners(changes, order_cols, key).select(key, *value_cols)
    vals = {c: F.when(F.col("n._hit"), F.col(f"n.{c}") if c in value_cols
                      else F.lit(None).cast(table.schema[c].dataType)).otherwise(F.col(f"o.{c}"))
            for c in table.columns}
    for c in value_cols:
        vals.setdefault(c, F.col(f"n.{c}"))
    return _merge(table, win, key, vals, None, broadcast_limit)


def delete_keys(table: DataFrame, keys: DataFrame, key: str = KEY) -> DataFrame:
    """Remove rows whose key is in the first column of ``keys``; unknown keys change nothing."""
    k = keys.select(F.col(f"`{keys.columns[0]}`").alias("_del_key")).where(F.col("_del_key").isNotNull())
    return table.join(k, table[key] == k["_del_key"], "left_anti")


def change_log_summary(changes: DataFrame, value_cols: Sequence[str], order_cols: Sequence[str],
                       op_col: str = "op", upsert: str = "U", delete: str = "D",
                       key: str = KEY) -> DataFrame:
    """Collapse a log of upserts and deletes to one summary row per key.

    The summary holds the last delete and last upsert (as ordering structs)
    and, per value column, the last non-null upserted value with its
    ordering. Summaries merge by taking maxima (:func:`merge_summaries`), so a
    log may be summarized in any split and any order.
    """
    ordering = "struct(" + ", ".join(_q(c) for c in order_cols) + ")"
    is_u = f"{_q(op_col)} = {_sql_text(upsert)}"
    is_d = f"{_q(op_col)} = {_sql_text(delete)}"
    aggs = [f"max(CASE WHEN {is_d} THEN {ordering} END) AS _last_d",
            f"max(CASE WHEN {is_u} THEN {ordering} END) AS _last_u"]
    for c in value_cols:
        c_ord = f"CASE WHEN {is_u} AND {_q(c)} IS NOT NULL THEN {ordering} END"
        aggs += [f"max_by({_q(c)}, {c_ord}) AS {_q(c)}", f"max({c_ord}) AS {_q('_ord_' + c)}"]
    return require_keys(changes, key).groupBy(key).agg(*[F.expr(a) for a in aggs])


def merge_summaries(a: DataFrame, b: DataFrame, value_cols: Sequence[str], key: str = KEY) -> DataFrame:
    """Merge two change-log summaries as if their logs had been summarized together."""
    aggs = ["max(_last_d) AS _last_d", "max(_last_u) AS _last_u"]
    for c in value_cols:
        o = _q("_ord_" + c)
        aggs += [f"max_by({_q(c)}, {o}) AS {_q(c)}", f"max({o}) AS {o}"]
    return a.unionByName(b).groupBy(key).agg(*[F.expr(x) for x in aggs])


def apply_summary(table: DataFrame, log: DataFrame, value_cols: Sequence[str], key: str = KEY,
                  broadcast_limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Apply a change-log summary to a keyed table (see :func:`apply_change_log`).

    The per-column rules are SQL text, so building the plan costs one parse
    per column however many columns the table has.
    """
    alive = "n._last_u IS NOT NULL AND (n._last_d IS NULL OR n._last_u > n._last_d)"

    def changed(c: str, base: str) -> str:
        o = "n." + _q("_ord_" + c)
        return (f"CASE WHEN {o} IS NOT NULL AND (n._last_d IS NULL OR {o} > n._last_d) THEN n.{_q(c)} "
                f"WHEN n._last_d IS NOT NULL THEN NULL ELSE {base} END")

    vals: dict[str, str] = {}
    for c in table.columns:
        stored = "o." + _q(c)
        if c in value_cols:
            vals[c] = f"CASE WHEN n._hit THEN {changed(c, stored)} ELSE {stored} END"
        else:
            vals[c] = f"CASE WHEN n._hit AND n._last_d IS NOT NULL THEN NULL ELSE {stored} END"
    for c in value_cols:
        vals.setdefault(c, changed(c, "NULL"))
    return _merge(table, log, key, vals, alive, broadcast_limit)


def apply_change_log(table: DataFrame, changes: DataFrame, value_cols: Sequence[str],
                     order_cols: Sequence[str], op_col: str = "op", upsert: str = "U",
                     delete: str = "D", key: str = KEY,
                     broadcast_limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Apply a log of upserts and deletes to a keyed table, in ``order_cols`` order per key.

    An upsert sets each value column that is not null in it and keeps the
    old value where it is null. A delete removes the whole row. An upsert on
    an unknown or removed key starts a new row whose other columns are null.

    The whole log collapses in one aggregation per key: the last delete, the
    last upsert, and per value column the last upsert where it is not null.
    Only upserts after the last delete count, so nothing is replayed row by
    row and the log may arrive in any order.
    """
    log = change_log_summary(changes, value_cols, order_cols, op_col, upsert, delete, key)
    return apply_summary(table, log, value_cols, key, broadcast_limit)


def write_keyed(df: DataFrame, path: str, key: str = KEY, mode: str = "errorifexists",
                resort: bool = True) -> None:
    """Write a keyed table sorted by key, so prefix scans prune on Parquet statistics.

    ``resort`` range-partitions the whole table by key (a shuffle): right for
    a table built from scratch. A table produced by a mutation of a sorted
    table (``resort=False``) keeps its partitioning: stored rows stream
    through the merge in order, new keys land in a few extra files, and only
    a sort within each partition is needed, with no shuffle.
    """
    out = df.repartitionByRange(F.col(key)) if resort else df
    out.sortWithinPartitions(key).write.mode(mode).parquet(path)
