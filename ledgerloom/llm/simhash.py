"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Documents become 64-bit fingerprints; equal fingerprints collapse to one row. Two
fingerprints within ``max_bits`` of each other must agree on at least two of
``max_bits + 2`` blocks of bits, so each is dealt out once per pair of blocks, and only
fingerprints that agree on a pair meet. There a table of Hamming distances to fixed
reference fingerprints (pivots) decides: by the triangle inequality, near fingerprints
have near distances to every pivot, so the largest difference in the table discards
most pairs, and the survivors are compared bit by bit. Rows arrive sorted by their
distance to the first pivot, and a task only remembers the rows still within reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.texts import stored

BITS = 64
SEED = 42
#: For each byte value, its eight bits, lowest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_SLOTS = np.arange(8) * 256
#: Reference fingerprints: hashes of 0, 1, 2, ...
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), SEED) for i in range(16)], dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, words are separated by ASCII white space, and each occurrence
    of a shingle votes with its XXH64. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    k = min(shingle_words, len(words))
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    hashes = np.array([digest(view[a:b], SEED) for a, b in
                       zip(starts[:len(words) - k + 1].tolist(), (ends[k - 1:] - 1).tolist())], dtype="<u8")
    slots = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_SLOTS
    votes = np.bincount(slots.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(2 * votes.ravel() > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) for every document, fp being the fingerprint's bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([fingerprint(t, shingle_words) for t in b.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fp long")


def _blocks(max_bits: int) -> list[int]:
    """Bit masks that cut a fingerprint into max_bits + 2 blocks of nearly equal width."""
    cuts = np.linspace(0, BITS, max_bits + 3).astype(int)
    return [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cuts[:-1], cuts[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _near_pairs(key: np.ndarray, fp: np.ndarray, fresh: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j), i < j, j >= fresh, of equal keys and fingerprints within max_bits.

    Rows are sorted by key and distance to the first pivot.
    """
    table = np.bitwise_count(fp[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    found, step = [], 1
    while step < len(fp):
        i = np.arange(max(0, fresh - step), len(fp) - step)
        i = i[(key[i] == key[i + step]) & (table[i + step, 0] - table[i, 0] <= max_bits)]
        if not len(i):
            break
        i = i[np.abs(table[i] - table[i + step]).max(axis=1) <= max_bits]
        i = i[np.bitwise_count(fp[i] ^ fp[i + step]) <= max_bits]
        found.append(np.stack([i, i + step]))
        step += 1
    return tuple(np.concatenate(found, axis=1)) if found else (np.empty(0, int), np.empty(0, int))


def _spanning(i: np.ndarray, j: np.ndarray) -> list[int]:
    """Positions of links that join two groups not yet joined; the others add nothing."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = x = root.get(up, up)
        return x

    kept = []
    for at, (a, b) in enumerate(zip(i.tolist(), j.tolist())):
        if (a := find(a)) != (b := find(b)):
            root[b] = a
            kept.append(at)
    return kept


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits`` of each other."""
    masks = [_signed(x | y) for x, y in combinations(_blocks(max_bits), 2)]
    keys = F.array(*[F.xxhash64(F.lit(n), F.col("fp").bitwiseAND(F.lit(m))) for n, m in enumerate(masks)])
    dealt = (prints.select("fp").distinct().select("fp", F.explode(keys).alias("key"))
             .withColumn("d0", F.bit_count(F.col("fp").bitwiseXOR(F.lit(_signed(int(PIVOTS[0])))))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, fp = np.empty(0, np.int64), np.empty(0, np.uint64)
        for b in batches:
            if not len(b):
                continue
            fresh = len(fp)
            key = np.concatenate([key, b.column(1).to_numpy()])
            fp = np.concatenate([fp, b.column(0).to_numpy().view(np.uint64)])
            i, j = _near_pairs(key, fp, fresh, max_bits)
            kept = _spanning(i, j)
            yield pa.RecordBatch.from_arrays([pa.array(fp[x[kept]].view(np.int64)) for x in (i, j)], ["a", "b"])
            reach = (key == key[-1]) & (np.bitwise_count(fp ^ PIVOTS[0]).astype(int)
                                        >= int(np.bitwise_count(fp[-1] ^ PIVOTS[0])) - max_bits)
            key, fp = key[reach], fp[reach]

    return dealt.repartition("key").sortWithinPartitions("key", "d0").select("fp", "key").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fp, component_id) per document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    component_id is the smallest doc_id that links reach, the document's own included.
    Null and empty texts share fingerprint 0. Null doc_ids are never a component_id
    while the component holds another id. Repeated rows stay.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, max_bits))
    labelled = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(smallest, "component").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def fingerprint_hex(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def near_duplicate_report(spark, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", fingerprint_hex(F.col("fp")).alias("fingerprint"), "component_id")
