"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Iterative quantisation learns a rotation under which the signs of a vector's components keep
as much of it as possible; thresholds at the medians balance every bit. Several rotations,
from different random starts, make a code as long as needed. The code is cut into substrings,
each with a table of its own, and vectors that agree in a whole substring are compared: first
by their codes, so that a pair counts in the first table where it meets only, then by the
cosine of the original vectors.

Substrings grow with the number of vectors, so unrelated vectors rarely share one. How many
tables are needed is measured on pairs at the least similarity, made from a bounded sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.simhash import _spanning
from ledgerloom.llm.texts import stored

SAMPLE = 4096
RECALL = 0.995  # of pairs at the least similarity
MOST_TABLES = 512
CELL = 2048  # vectors compared with each other at once
PAIRS_AT_ONCE = 1 << 17


def _finite(embedding: str) -> str:
    return f"{embedding} IS NOT NULL AND forall({embedding}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists({embedding}, x -> x <> 0)"


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


class Codes:
    """Learned rotations with balanced thresholds, and the substrings that index the code."""

    def __init__(self, sample: np.ndarray, vectors: int, similarity: float):
        """``sample`` holds unit vectors, ``vectors`` says how many will be indexed."""
        rng, dims = np.random.default_rng(12), sample.shape[1]
        # A pair at exactly the least similarity for each vector of the sample.
        side = rng.standard_normal(sample.shape)
        side = _unit(side - (side * sample).sum(axis=1, keepdims=True) * sample) if dims > 1 else sample
        near = similarity * sample + math.sqrt(1 - similarity ** 2) * side
        self.mean = sample.mean(axis=0)
        spread, axes = np.linalg.eigh(np.cov((sample - self.mean).T).reshape(dims, dims) if len(sample) > 1 else np.eye(dims))
        axes = axes[:, np.argsort(-spread)[:64]]
        self.width = min(axes.shape[1], max(8, math.ceil(math.log2(max(vectors, 2))) - 2))
        per_rotation = max(1, axes.shape[1] // self.width)
        self.turns, self.middles, missed = [], [], np.ones(len(sample), bool)
        while len(self.turns) * per_rotation < MOST_TABLES and (not self.turns or missed.mean() > 1 - RECALL):
            self.turns.append(axes @ self._rotation((sample - self.mean) @ axes, rng))
            self.middles.append(np.median((sample - self.mean) @ self.turns[-1], axis=0))
            own, other = (self._keys(x, len(self.turns) - 1) for x in (sample, near))
            missed &= (own != other).all(axis=1)

    @staticmethod
    def _rotation(x: np.ndarray, rng: np.random.Generator, rounds: int = 30) -> np.ndarray:
        """Alternates between the signs of the rotated vectors and the rotation that brings them closest to these."""
        turn = np.linalg.qr(rng.standard_normal((x.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(x @ turn >= 0, 1.0, -1.0).T @ x)
            turn = (left @ right).T
        return turn

    def _keys(self, x: np.ndarray, turn: int) -> np.ndarray:
        bits = (x - self.mean) @ self.turns[turn] >= self.middles[turn]
        n = bits.shape[1] // self.width
        return bits[:, :n * self.width].reshape(len(x), n, self.width) @ (1 << np.arange(self.width, dtype=np.int64))

    def keys(self, x: np.ndarray) -> np.ndarray:
        """One substring of the code per table, for each unit vector."""
        return np.concatenate([self._keys(x, t) for t in range(len(self.turns))], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def linked_pairs(key: np.ndarray, side: np.ndarray, codes: np.ndarray, table: np.ndarray, unit: np.ndarray, fresh: int,
                 similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j), i < j, j >= fresh, of one cell that are similar and meet in no earlier table.

    Rows are sorted by cell. In a cell between two parts of a bucket, ``side`` tells the parts
    apart, and only rows of different parts are compared; elsewhere it is -1.
    """
    found, step = [np.empty((2, 0), np.int64)], 1
    while step < len(key):
        i = np.arange(max(0, fresh - step), len(key) - step)
        i = i[key[i] == key[i + step]]
        if not len(i):
            break
        i = i[(side[i] < 0) | (side[i] != side[i + step])]
        for at in np.split(i, range(PAIRS_AT_ONCE, len(i), PAIRS_AT_ONCE)):
            at = at[(codes[at] == codes[at + step]).argmax(axis=1) == table[at]]
            at = at[np.einsum("ij,ij->i", unit[at], unit[at + step]) >= similarity]
            found.append(np.stack([at, at + step]))
        step += 1
    return tuple(np.concatenate(found, axis=1))


def compare(cells: DataFrame, similarity: float) -> DataFrame:
    """(id, links, other) from rows sorted by cell: what a cell adds to a vector's links, and pairs that connect its similar vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in batches:
            if not len(b):
                continue
            rows = [b.column(c).to_numpy() for c in range(5)] + [_matrix(b.column(5)), _unit(_matrix(b.column(6)))]
            fresh = len(held[0]) if held else 0
            key, side, table, ids, copies, codes, unit = held = [np.concatenate(x) for x in zip(held, rows)] if held else rows
            i, j = linked_pairs(key, side, codes, table, unit, fresh, similarity)
            links = np.zeros(len(key), np.int64)
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            some, joined = np.flatnonzero(links), _spanning(i, j)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([ids[some], ids[i[joined]]])), pa.array(np.concatenate([links[some], np.zeros(len(joined), np.int64)])),
                 pa.array(np.concatenate([ids[some], ids[j[joined]]]))], ["id", "links", "other"])
            held = [x[key == key[-1]] for x in held]

    return cells.select("cell", "side", "table", "id", "copies", "codes", "embedding").mapInArrow(run, "id long, links long, other long")


def similar_vectors(distinct: DataFrame, similarity: float) -> DataFrame:
    """Links between different vectors (id, copies, embedding), as ``compare`` returns them."""
    sample = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(sample):
        return distinct.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("other"))
    model = distinct.sparkSession.sparkContext.broadcast(Codes(_unit(_matrix(sample)), distinct.count(), similarity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = model.value.keys(_unit(_matrix(b.column(2)))) if len(b) else np.empty((0, 1), np.int64)
            codes = pa.ListArray.from_arrays(np.arange(len(b) + 1, dtype=np.int32) * keys.shape[1], pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([*b.columns, codes], ["id", "copies", "embedding", "codes"])

    kind = distinct.schema["embedding"].dataType.simpleString()
    coded = stored(distinct.select("id", "copies", "embedding").mapInArrow(run, f"id long, copies long, embedding {kind}, codes array<long>"), "embedding-codes")
    entries = coded.select("id", F.posexplode("codes").alias("table", "key"))
    met = stored(entries.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1"), "shared-codes")
    # Only now do the vectors move, and only to buckets that others share. Large ones are cut into
    # parts, and every two parts meet in a cell of their own.
    spots = entries.join(met, ["table", "key"]).groupBy("id").agg(F.collect_list(F.struct("table", "key", "n")).alias("spots"))
    cells = (coded.join(spots, "id").withColumn("s", F.explode("spots")).drop("spots")
             .withColumns({"parts": F.expr(f"cast(1 + (s.n - 1) div {CELL} as int)")})
             .withColumn("own", F.expr("cast(pmod(xxhash64(id), parts) as int)"))
             .withColumn("with", F.explode(F.expr("sequence(0, parts - 1)")))
             .select("id", "copies", "embedding", "codes", F.col("s.table").cast("long").alias("table"),
                     F.expr("xxhash64(s.table, s.key, least(own, with), greatest(own, with))").alias("cell"),
                     F.expr("cast(if(own = with, -1, own) as long)").alias("side")))
    return compare(cells.repartition("cell").sortWithinPartitions("cell"), similarity)


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors(vec_id, embedding)``.

    Vectors are linked if the cosine of their angle, in double precision, is at least
    ``similarity``. n_links counts the other vectors linked directly, component_id is the
    smallest vec_id that links reach, the vector's own included, and kept marks the vectors
    that are their component's own. Equal vectors are compared once, whatever their number.
    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, and neither do those of another length than the most common one.
    Every other row is indexed; links may be missed where no table brings a pair together.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    usable = vectors.where(_finite("embedding"))
    length = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("embedding") == (length.n if length else 0))
    copies = usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(copies, "distinct-embeddings")
    found = stored(similar_vectors(distinct, similarity), "embedding-links")
    links = found.where("id = other").groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("id <> other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    judged = (distinct.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (vectors.join(judged, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_vectors_report(spark, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors over the whole embeddings table."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
