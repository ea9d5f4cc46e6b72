"""Parquet tables laid out so that filters on any of several columns need few files.

Each column's values are ranked by cut points from a sample of rows. The bits of the ranks
are interleaved, which numbers the cells of the grid they span along a curve that keeps
neighbours together, and each file takes an equal share of the rows along that curve.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a column's rank: up to 32 ranks, so the cut points stay a short list of literals.
RANK_BITS = 5
SAMPLE_ROWS = 1 << 13


def curve_cell(df: DataFrame, by: list[Column]) -> Column:
    """The place of a row's cell along the curve over the ranks of ``by``; nulls rank first.

    The sample holds at most ``SAMPLE_ROWS`` rows, picked by a hash of the whole row, so
    frequent values take as many ranks as their share of the rows.
    """
    values = [c.alias(f"c{i}") for i, c in enumerate(by)]
    sample = df.select(F.xxhash64(*df.columns).alias("pick"), *values).orderBy("pick").limit(SAMPLE_ROWS).collect()
    ranks = []
    for i, c in enumerate(by):
        seen = sorted(r[i + 1] for r in sample if r[i + 1] is not None)
        cuts = [seen[len(seen) * k >> RANK_BITS] for k in range(1, 1 << RANK_BITS)] if seen else []
        ranks.append(reduce(add, [F.coalesce((c >= F.lit(cut)).cast("int"), F.lit(0)) for cut in cuts], F.lit(0)))
    bits = [F.shiftleft(F.shiftright(r, b).bitwiseAND(F.lit(1)), b * len(by) + i)
            for b in range(RANK_BITS) for i, r in enumerate(ranks)]
    return reduce(add, bits)


def write_clustered(df: DataFrame, path: str, by: list[Column], files: int) -> None:
    """Write ``df`` to the new folder ``path`` as ``files`` files, one per row if there are fewer rows.

    Reads ``df`` three times, so pass a stored table. Rows that are equal in every column share a file.
    """
    n = max(1, min(files, df.count()))
    df.repartitionByRange(n, curve_cell(df, by), *by, F.xxhash64(*df.columns)).write.parquet(path)
