"""Mixing sources to target weights in equal blocks of words.

Targets come from weights, with a limit on how often a source may be repeated. Words are
then handed out as equal blocks by Sainte-Laguë's highest quotients, first to sources,
then to the shards of each source, so every shard knows its whole number of blocks.
Inside a shard, documents lie end to end in a seeded random order, and the blocks taken
are spread evenly over them from a seeded start.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.texts import WORD_PATTERN, stored

MAX_SHARDS = 4096


def apportion(weights, seats: int) -> np.ndarray:
    """Sainte-Laguë: give each seat to the highest quotient weight / (2 * seats held + 1).

    The quotient that the last seat needs is found by bisection, so the cost does not
    grow with the number of seats. Equal quotients go to the earlier weight.
    """
    w = np.maximum(np.asarray(weights, float), 0)
    if seats <= 0 or not w.sum():
        return np.zeros(len(w), np.int64)
    held = lambda q: np.floor((w / q + 1) / 2).astype(np.int64)
    low, high = w.sum() / (2 * seats + len(w)) / 2, w.max() * 2
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if held(mid).sum() > seats else (low, mid)
    out = held(high * (1 + 1e-9))  # seats at the very threshold are ties, dealt one by one
    for _ in range(int(seats - out.sum())):
        out[np.argmax(w / (2 * out + 1))] += 1
    return out


def fill_targets(sizes, weights, share: float, max_repeats: float) -> np.ndarray:
    """Split ``share`` of all words by weight; what exceeds ``max_repeats`` of a source goes to the others."""
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    target, open_, left = np.zeros(len(size)), np.ones(len(size), bool), share * size.sum()
    while open_.any():
        part = left * weight / weight[open_].sum()
        full = open_ & (part > max_repeats * size)
        if not full.any():
            target[open_] = part[open_]
            break
        target[full] = max_repeats * size[full]
        left -= target[full].sum()
        open_ &= ~full
    return target


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2,
                block_words: int = 64, shard_words: int = 1 << 16, seed: int = 42) -> DataFrame:
    """How many words of each document the mix takes.

    Returns (doc_id, source, size, source_size, target, taken) for every row. Sources in
    code point order, null last, get ``weights`` in turn. ``share`` is the mix's size in
    relation to all words; no source or document is taken more than ``max_repeats``
    times. Null and empty texts have size 0. The same rows and seed give the same mix,
    whatever the partitioning. One task sees one row per source, another one row per
    shard of a source, of which there are at most ``MAX_SHARDS``.
    """
    sized = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
                               .cast("long").alias("size")), "document-sizes")

    def plan(sources: pd.DataFrame) -> pd.DataFrame:
        order = sources.assign(key=[(bool(pd.isna(s)), b"" if pd.isna(s) else s.encode()) for s in sources["source"]]).sort_values("key")
        order["target"] = fill_targets(order["source_size"], np.resize(np.array(weights, float), len(order)), share, max_repeats)
        order["blocks"] = apportion(order["target"], round(order["target"].sum() / block_words))
        order["shards"] = np.clip(-(-order["source_size"] // shard_words), 1, MAX_SHARDS)
        return order.drop(columns="key")

    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")).groupBy().applyInPandas(
        plan, "source string, source_size long, target double, blocks long, shards long"), "source-targets")
    dealt = sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop(
        "_source").withColumn("place", F.xxhash64(F.lit(seed), "doc_id")).withColumn("shard", F.pmod("place", "shards"))

    def quotas(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        n = np.maximum(1, np.round(shards["words"] / block_words)).astype(np.int64)
        # Blocks are as long as whole blocks per shard allow; the source's words decide how many it gets.
        seats = round(shards["blocks"].iloc[0] * block_words * n.sum() / max(1, shards["words"].sum()))
        return shards.assign(n=n, quota=np.minimum(apportion(n, seats), max_repeats * n))[["source", "shard", "n", "quota", "words"]]

    shards = dealt.groupBy("source", "shard").agg(F.sum("size").alias("words"), F.first("blocks").alias("blocks")).groupBy(
        "source").applyInPandas(quotas, "source string, shard long, n long, quota long, words long").select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "n", "quota", "words")

    def taken_before(words):
        """Words of the selected blocks among the first ``words`` words of the shard."""
        at = words * F.col("n") / F.greatest("words", F.lit(1))
        block = F.floor(at)
        picked = lambda i: F.floor(i * F.expr("quota % n") / F.col("n") + F.col("start"))
        return F.round((picked(block) + (picked(block + 1) - picked(block)) * (at - block)) * F.col("words") / F.col("n"))

    tape = Window.partitionBy("source", "shard").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (dealt.join(shards, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
            .withColumn("end", F.sum("size").over(tape))
            .withColumn("start", F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.lit(1000)) / 1000)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.expr("quota div n") * F.col("size") + taken_before(F.col("end"))
                     - taken_before(F.col("end") - F.col("size"))).cast("long").alias("taken")))


def source_mix(spark, data_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
