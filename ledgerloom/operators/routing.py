"""Domain routing: split rows between a main and an error destination by a rule."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, rule: Column, main: str, error: str,
          column: str = "destination") -> DataFrame:
    """Tag each row with ``main`` where ``rule`` is true, else ``error``.

    A rule that cannot be decided (null) routes to ``error``, so main plus
    error rows always equal the input rows.
    """
    return df.withColumn(column, F.when(F.coalesce(rule, F.lit(False)), F.lit(main)).otherwise(F.lit(error)))


def write_routed(df: DataFrame, path: str, column: str = "destination", mode: str = "errorifexists") -> None:
    """Write main and error rows in one pass, one folder per destination."""
    df.write.mode(mode).partitionBy(column).parquet(path)


@dataclass(frozen=True)
class SourceSpec:
    """A source table of a domain and the columns the domain takes from it."""

    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class DomainSpec:
    """A data domain: its sources, and main and error destinations with their columns."""

    domain: str
    sources: tuple[SourceSpec, ...]
    main: str
    error: str
    destination_columns: tuple[str, ...]


def run_domain(spec: DomainSpec, tables: dict[str, DataFrame],
               transform: Callable[[dict[str, DataFrame]], DataFrame], rule: Column) -> DataFrame:
    """Project each source to its listed columns, apply ``transform``, route by ``rule``.

    Returns the destination columns plus ``destination`` (``spec.main`` or
    ``spec.error``); main plus error rows equal the transformed rows.
    """
    projected = {s.table: tables[s.table].select(*s.columns) for s in spec.sources}
    shaped = transform(projected).withColumn("_rule", rule)
    routed = route(shaped, F.col("_rule"), spec.main, spec.error)
    return routed.select(*spec.destination_columns, "destination")
