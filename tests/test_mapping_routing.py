"""Column mappings, domain routing and replaying keyed mutations."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collected import rows
from ledgerloom.operators import keyed
from ledgerloom.operators.mapping import POSITION_MAPPING, Mapper, Mapping
from ledgerloom.operators.routing import DomainSpec, SourceSpec, run_domain


def test_mapping_lists_and_schema():
    m = POSITION_MAPPING
    assert m.long_to_short() == {"acct_key": "akey", "posn_as_of_dt": "posndt"}
    assert [(f.name, f.dataType, f.nullable) for f in m.long_schema().fields] == [
        ("acct_key", T.StringType(), True), ("posn_as_of_dt", T.LongType(), True)]
    assert Mapper("x", T.StringType()).long_name == "x"


def test_mapped_selects_and_rename(spark):
    feed = spark.createDataFrame([("001", "1700000000"), ("002", "bad")], "akey string, posndt string")
    out = POSITION_MAPPING.short_to_long(feed)
    assert out.columns == ["acct_key", "posn_as_of_dt"]
    assert rows(out) == [("001", 1700000000), ("002", None)]
    assert POSITION_MAPPING.long_to_short_rename(out).columns == ["akey", "posndt"]


def test_select_by_type_and_exclude(spark):
    m = (Mapping().register(Mapper("a", T.StringType())).register(Mapper("n", T.LongType()))
         .register(Mapper("b", T.StringType())).register(Mapper("m", T.LongType())))
    df = spark.createDataFrame([("x", 1, "y", 2)], "a string, n bigint, b string, m bigint")
    assert m.select_by_type(df, T.LongType()).columns == ["n", "m"]
    assert m.select_by_type(df, T.LongType(), exclude=True).columns == ["a", "b"]


def test_domain_spec_routes_every_row(spark):
    spec = DomainSpec("position", (SourceSpec("src", ("acct_key",)),), "position_main", "position_error",
                      ("acct_key",))
    src = spark.createDataFrame([("A", 1), ("", 2), (None, 3)], "acct_key string, other int")
    out = run_domain(spec, {"src": src}, lambda t: t["src"], F.length("acct_key") > 0)
    assert out.columns == ["acct_key", "destination"]
    assert rows(out) == sorted([("A", "position_main"), ("", "position_error"), (None, "position_error")], key=repr)


TABLE = [("A1#1", "open", 10), ("A1#2", None, 20)]
CHANGES = [("A1#1", None, 11, 1, 1), ("C3#1", "new", None, 1, 2), ("C3#1", "new", None, 1, 2)]


@pytest.mark.parametrize("op", ["put", "upsert", "replace", "delete"])
def test_mutation_applied_twice_equals_once(spark, op):
    table = spark.createDataFrame(TABLE, "rowkey string, status string, qty bigint")
    changes = spark.createDataFrame(CHANGES, "rowkey string, status string, qty bigint, seq bigint, change_id bigint")
    fn = {"put": keyed.put_merge, "upsert": keyed.column_upsert, "replace": keyed.row_replace}.get(op)

    def apply(t):
        if op == "delete":
            return keyed.delete_keys(t, changes.select("rowkey"))
        return fn(t, changes, ["status", "qty"], ["seq", "change_id"]).select(*table.columns)

    once = apply(table)
    assert rows(apply(once)) == rows(once)
