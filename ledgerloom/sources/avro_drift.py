"""Avro files written under changing schemas, read as one table."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.avro_headers import read_avro_schemas
from ledgerloom.sources.files import avro_format

#: Avro's number types, each of which can be read as any later one.
NUMBERS = ["int", "long", "float", "double"]


def _fields(schema: str | None) -> dict[str, str] | None:
    """Field names and types (as JSON text, without null) of a record schema; None if it is none."""
    try:
        parsed = json.loads(schema or "null")
        if parsed["type"] != "record":
            return None
        out = {}
        for field in parsed["fields"]:
            kind = field["type"]
            if isinstance(kind, list):
                kind = [k for k in kind if k != "null"]
                kind = kind[0] if len(kind) == 1 else kind or "null"
            if isinstance(kind, dict) and kind.keys() == {"type"}:
                kind = kind["type"]
            out[field["name"]] = json.dumps(kind, sort_keys=True)
        return out
    except (ValueError, KeyError, TypeError):
        return None


def _common_type(kinds: Counter[str]) -> str:
    """The widest number type if there is any, else the type of most files."""
    numbers = [n for n in NUMBERS if json.dumps(n) in kinds]
    return json.dumps(numbers[-1]) if numbers else min(kinds, key=lambda k: (-kinds[k], k))


def common_schema(schemas: dict[str | None, int]) -> tuple[str | None, dict[str | None, str]]:
    """One reader schema for files of several writer schemas, and why the others don't fit.

    ``schemas`` counts the files of each schema. The reader schema has every field of the
    files that fit; a field has the widest of its number types and may be null. A file
    doesn't fit if a field is no number where others have numbers, or otherwise differs from
    the type that most files give it.
    """
    order = sorted(schemas, key=lambda s: (-len(_fields(s) or ()), s or ""))
    known = {s: f for s in order if (f := _fields(s)) is not None}
    reasons: dict[str | None, str] = {s: "no readable record schema" for s in order if s not in known}

    def types() -> dict[str, str]:
        kinds: dict[str, Counter[str]] = {}
        for s, fields in known.items():
            for name, kind in fields.items():
                kinds.setdefault(name, Counter())[kind] += schemas[s]
        return {name: _common_type(k) for name, k in kinds.items()}

    numbers, common = {json.dumps(n) for n in NUMBERS}, types()
    for s, fields in list(known.items()):
        odd = [f"{name} is {kind}, not {common[name]}" for name, kind in fields.items()
               if kind != common[name] and not {kind, common[name]} <= numbers]
        if odd:
            reasons[s] = "; ".join(sorted(odd))
            del known[s]
    if not known:
        return None, reasons
    fields = [{"name": name, "type": "null" if kind == '"null"' else ["null", *(k if isinstance(k := json.loads(kind), list) else [k])],
               "default": None} for name, kind in types().items()]
    return json.dumps({"type": "record", "name": json.loads(next(iter(known)))["name"], "fields": fields}), reasons


def read_drifting_avro(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """All Avro files under ``path`` as one table with every field of the files that fit together.

    Only file headers are read to find the common schema, and only the different schemas and
    the file names come to the driver, as in any file listing. Files that don't fit load
    nothing; ``<out_dir>/misfits`` lists their path and the reason.
    """
    read_avro_schemas(spark, path).write.parquet(f"{out_dir}/schemas")
    files = spark.read.schema("path string, schema_json string").parquet(f"{out_dir}/schemas")
    schema, reasons = common_schema({r[0]: r[1] for r in files.groupBy("schema_json").count().collect()})
    misfits = spark.createDataFrame(list(reasons.items()), "schema_json string, reason string")
    listed = files.join(misfits, files["schema_json"].eqNullSafe(misfits["schema_json"]), "left").select("path", "reason")
    listed.where("reason IS NOT NULL").write.parquet(f"{out_dir}/misfits")
    if schema is None:
        raise ValueError(f"no readable Avro file under {path}")
    fitting = [r[0] for r in listed.where(F.col("reason").isNull()).select("path").collect()]
    return spark.read.format(avro_format(spark)).option("avroSchema", schema).load(fitting)
