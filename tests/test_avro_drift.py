"""Avro files of changing schemas: widened numbers, added fields, and files that don't fit."""

import json

import pytest

from ledgerloom.sources.avro_drift import common_schema, read_drifting_avro
from ledgerloom.sources.files import avro_format


def _schema(**fields):
    return json.dumps({"type": "record", "name": "r", "fields": [{"name": n, "type": t} for n, t in fields.items()]})


def test_common_schema_widens_numbers_and_names_misfits():
    small, big = _schema(a="int", b=["null", "string"]), _schema(a=["long", "null"], c={"type": "double"})
    text, nested = _schema(a="string", d="int"), _schema(b={"type": "array", "items": "int"})
    schemas = {small: 2, big: 1, text: 9, nested: 1, None: 1, "{": 1, '"int"': 1}
    merged, reasons = common_schema(schemas)
    assert {f["name"]: f["type"][1] for f in json.loads(merged)["fields"]} == {"a": "long", "b": "string", "c": "double"}
    assert reasons.keys() == {text, nested, None, "{", '"int"'} and reasons[text] == 'a is "string", not "long"'
    assert common_schema(dict(reversed(schemas.items()))) == (merged, reasons)
    assert common_schema({None: 2}) == (None, {None: "no readable record schema"})


def test_files_are_read_under_the_common_schema(spark, scratch):
    for name, select in {"one": ["id", "id AS n"], "two": ["id", "CAST(id AS int) AS n", "'x' AS s"],
                         "three": ["id", "'text' AS n"], "four": ["id", "CAST(id AS double) / 2 AS part"]}.items():
        spark.range(2).selectExpr(*select).coalesce(1).write.format(avro_format(spark)).save(f"{scratch}/in/{name}")
    got = read_drifting_avro(spark, f"{scratch}/in", f"{scratch}/out").select("id", "n", "s", "part")
    assert dict(got.dtypes) == {"id": "bigint", "n": "bigint", "s": "string", "part": "double"}
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(i, i, None, None) for i in range(2)] + [(i, i, "x", None) for i in range(2)] + [(i, None, None, i / 2) for i in range(2)], key=str)
    misfits = spark.read.parquet(f"{scratch}/out/misfits").collect()
    assert [("/three/" in r.path, r.reason) for r in misfits] == [(True, 'n is "string", not "long"')]


def test_a_folder_without_readable_files_is_refused(spark, scratch):
    spark.range(1).write.parquet(f"{scratch}/in/a.avro")
    with pytest.raises(ValueError, match="no readable"):
        read_drifting_avro(spark, f"{scratch}/in", f"{scratch}/out")
