"""Removing long byte strings that an earlier document already holds.

A byte goes if a string of 50 bytes that covers it also starts in a document with a
smaller id. Documents are packed into compressed shards, written once. Every 50-byte
window of a text is assigned to its anchor, the 20-byte string inside it with the smallest
hash, so equal windows share their anchor wherever they stand, and the windows of one
anchor form a short run. That leads to three passes over the shards:

1. each shard reports its anchors, and learns which of them other documents have too;
2. it sends the runs of those anchors to the anchor's bucket. Runs that are equal as a
   whole are settled there by their smallest document. The others go through suffix
   arrays, one for each few megabytes: common prefixes of 50 bytes group equal windows,
   and binary search merges the arrays;
3. with the answers, it removes the bytes.

What a shard sends holds each run once, however often it occurs, so a passage that a
third of all documents share costs one row per shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.suffix_array import FirstOwners
from ledgerloom.llm.texts import stored

WINDOW, ANCHOR = 50, 20
SPAN = WINDOW - ANCHOR + 1  # places of an anchor in a window
SHARD_BYTES = 4 << 20
BUCKET_BYTES = 24 << 20  # of documents per bucket of anchors
ARRAY_BYTES = 4 << 20  # of runs per suffix array
CHUNK = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_POSITION = np.uint64((1 << 24) - 1)

SHARD = "shard long, ids array<long>, sizes array<long>, text binary"


def _mixed(h: np.ndarray, more: np.ndarray) -> np.ndarray:
    h = (h ^ more) * _MIX
    return h ^ (h >> np.uint64(29))


def _eight(text: np.ndarray, start: int = 0) -> np.ndarray:
    """The eight bytes from each position on, as one integer."""
    return np.ndarray(max(0, len(text) - start - 7), "<u8", text.data, offset=start, strides=(1,))


def pack(docs: DataFrame) -> DataFrame:
    """Documents packed into shards of a few megabytes of compressed text, in the order they come."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, ids, texts = TaskContext.get().partitionId(), 0, [], []

        def shard() -> pa.RecordBatch:
            text = zstandard.ZstdCompressor(level=3).compress(b"".join(texts))
            return pa.RecordBatch.from_pydict({"shard": [task << 32 | made], "ids": [ids], "sizes": [[len(t) for t in texts]], "text": [text]})

        size = 0
        for b in batches:
            for i, t in zip(b.column(0).to_pylist(), b.column(1)):
                t = (t.as_py() or "").encode()
                if ids and size + len(t) > SHARD_BYTES:
                    yield shard()
                    made, ids, texts, size = made + 1, [], [], 0
                ids.append(i)
                texts.append(t)
                size += len(t)
        if ids:
            yield shard()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SHARD)


class Shard:
    """One shard's text and the runs of windows that share an anchor."""

    def __init__(self, row: pa.Table):
        self.ids, self.sizes = row["ids"][0].as_py(), np.array(row["sizes"][0].as_py(), np.int64)
        self.shard = row["shard"][0].as_py()
        self.text = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["text"][0].as_py(), max(1, int(self.sizes.sum()))), np.uint8)
        self.ends = np.cumsum(self.sizes)
        known = np.array([i is not None for i in self.ids])
        ids = np.array([i or 0 for i in self.ids], np.int64)
        first, last, anchor = self._runs(known)
        self.first, self.last, self.anchor = first, last, anchor
        self.doc = ids[np.searchsorted(self.ends, first, side="right")]

    def _runs(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last window of each run, and the hash of its anchor. Documents without id have none."""
        found = [(np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)]
        for lo in range(0, len(self.text) - WINDOW + 1, CHUNK):
            text = self.text[lo:lo + CHUNK + WINDOW - 1]
            n = len(text) - ANCHOR + 1
            h = _mixed(_mixed(_mixed(_eight(text)[:n], np.uint64(1)), _eight(text, 8)[:n]), _eight(text, ANCHOR - 8)[:n])
            low = (h & ~_POSITION) | np.arange(n, dtype=np.uint64)
            width = 1
            while width < SPAN:
                step = min(width, SPAN - width)
                low, width = np.minimum(low[:-step], low[step:]), width + step
            at = (low & _POSITION).astype(np.int64)
            window = np.arange(lo, lo + len(at))
            doc = np.searchsorted(self.ends, [lo, lo + len(at) - 1], side="right")
            inside = np.zeros(len(at), bool)
            for d in range(doc[0], doc[1] + 1):
                if known[d]:
                    inside[max(0, self.ends[d] - self.sizes[d] - lo):max(0, self.ends[d] - WINDOW + 1 - lo)] = True
            window, at = window[inside], at[inside]
            new = np.ones(len(at), bool)
            new[1:] = (at[1:] != at[:-1]) | (window[1:] != window[:-1] + 1)
            heads = np.flatnonzero(new)
            tails = np.concatenate([heads[1:], [len(at)]]) - 1 if len(at) else heads
            found.append((window[heads], window[tails], h[at[heads]]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def run_keys(self, which: np.ndarray) -> np.ndarray:
        """A hash of the whole text of each of the given runs."""
        first, size = self.first[which], self.last[which] - self.first[which] + WINDOW
        eight, key = _eight(self.text), self.anchor[which] ^ size.astype(np.uint64)
        for o in range(0, WINDOW + SPAN - 1, 8):
            key = _mixed(key, eight[first + np.minimum(o, size - 8)])
        return key

    def distinct_runs(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the given runs, one for each different text: its key, the run, and its smallest document."""
        key = self.run_keys(which)
        order = np.lexsort((self.doc[which], key))
        heads = np.concatenate([[True], key[order][1:] != key[order][:-1]]) if len(key) else np.empty(0, bool)
        one = order[heads]
        return key[one], which[one], self.doc[which[one]]


def _bytes(x: np.ndarray) -> bytes:
    return np.ascontiguousarray(x).tobytes()


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _split(anchor: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Indices of the anchors of each bucket that has any."""
    bucket = (anchor >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield int(bucket[part[0]]), part


ANCHORS = "bucket long, shard long, anchors binary, repeated binary"
RUNS = "bucket long, shard long, anchors binary, keys binary, docs binary, sizes binary, text binary"


def report_anchors(shards: DataFrame, buckets: int) -> DataFrame:
    """Each shard's different anchors by bucket, and whether several of its documents have them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for k in range(len(b)):
                s = Shard(pa.Table.from_batches([b.slice(k, 1)]))
                order = np.lexsort((s.doc, s.anchor))
                anchor, doc = s.anchor[order], s.doc[order]
                heads = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])) if len(anchor) else np.empty(0, int)
                tails = np.concatenate([heads[1:], [len(anchor)]]) - 1 if len(heads) else heads
                one, repeated = anchor[heads], doc[heads] != doc[tails]
                rows = [(bucket, s.shard, _bytes(one[i]), _bytes(repeated[i])) for bucket, i in _split(one, buckets)]
                yield pa.RecordBatch.from_pydict({n: [r[c] for r in rows] for c, n in enumerate(["bucket", "shard", "anchors", "repeated"])},
                                                 pa.schema([("bucket", pa.int64()), ("shard", pa.int64()), ("anchors", pa.binary()), ("repeated", pa.binary())]))

    return shards.mapInArrow(run, ANCHORS)


def shared_anchors(table: pa.Table) -> pa.Table:
    """For one bucket: which of the anchors a shard reported occur in more than one document."""
    counts = np.array([len(a) // 8 for a in table["anchors"].to_pylist()])
    anchor, repeated = _joined(table, "anchors", np.uint64), _joined(table, "repeated", bool)
    _, inverse, times = np.unique(anchor, return_inverse=True, return_counts=True)
    shared = np.bincount(inverse, weights=repeated) + times > 1
    parts = np.split(np.arange(len(anchor)), np.cumsum(counts)[:-1])
    return pa.table({"shard": table["shard"], "anchors": pa.array([_bytes(anchor[p][shared[inverse[p]]]) for p in parts], pa.binary())})


def send_runs(shard: pa.Table, shared: pa.Table, buckets: int) -> pa.Table:
    """The different runs of a shard whose anchors are shared, by bucket."""
    rows = []
    if len(shard) and len(shared):
        s, wanted = Shard(shard), np.sort(_joined(shared, "anchors", np.uint64))
        if len(wanted):
            place = np.minimum(np.searchsorted(wanted, s.anchor), len(wanted) - 1)
            key, which, doc = s.distinct_runs(np.flatnonzero(wanted[place] == s.anchor))
            for bucket, i in _split(s.anchor[which], buckets):
                first, size = s.first[which[i]], s.last[which[i]] - s.first[which[i]] + WINDOW
                at = np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)
                rows.append((bucket, s.shard, _bytes(s.anchor[which[i]]), _bytes(key[i]), _bytes(doc[i]), _bytes(size.astype(np.uint8)),
                             zstandard.ZstdCompressor(level=3).compress(_bytes(s.text[at]))))
    names = ["bucket", "shard", "anchors", "keys", "docs", "sizes", "text"]
    return pa.table({n: pa.array([r[c] for r in rows], pa.int64() if c < 2 else pa.binary()) for c, n in enumerate(names)})


def _window_owners(texts: list[np.ndarray], docs: np.ndarray) -> list[np.ndarray]:
    """For each window of each run, the smallest document that holds the same 50 bytes."""
    sizes = np.array([len(t) for t in texts])
    owners, arrays, lo = FirstOwners(WINDOW), [], 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(np.cumsum(sizes[lo:]), ARRAY_BYTES, side="right")) + lo)
        text = np.concatenate(texts[lo:hi])
        run = np.repeat(np.arange(lo, hi), sizes[lo:hi])
        ends = np.repeat(np.cumsum(sizes[lo:hi]), sizes[lo:hi])
        at, group = owners.groups(text, ends - np.arange(len(text)) >= WINDOW)
        arrays.append((len(text), at, group, owners.add(text, at, group, docs[run[at]]), sizes[lo:hi]))
        lo = hi
    out = []
    for length, at, group, strings, size in arrays:
        owner = np.zeros(length, np.int64)
        owner[at] = owners.of(strings)[group]
        out += [x[:len(x) - WINDOW + 1] for x in np.split(owner, np.cumsum(size)[:-1])]
    return out


def settle_runs(table: pa.Table) -> pa.Table:
    """For one bucket: which windows of each run a smaller document holds, as a bit mask per run sent."""
    counts = np.array([len(a) // 8 for a in table["keys"].to_pylist()])
    anchor, key = _joined(table, "anchors", np.uint64), _joined(table, "keys", np.uint64)
    doc, size = _joined(table, "docs", np.int64), _joined(table, "sizes", np.uint8).astype(np.int64)
    _, one, run = np.unique(key, return_index=True, return_inverse=True)
    owner = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(owner, run, doc)
    mask = np.where(doc > owner[run], (1 << (size - WINDOW + 1)) - 1, 0)
    _, kind, kinds = np.unique(anchor[one], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(kinds[kind] > 1)  # anchors with runs that differ: compare window by window
    if len(mixed):
        text = np.frombuffer(b"".join(zstandard.ZstdDecompressor().decompress(t) for t in table["text"].to_pylist()), np.uint8)
        start = np.cumsum(size) - size
        owners = _window_owners([text[start[one[m]]:start[one[m]] + size[one[m]]] for m in mixed], owner[mixed])
        windows = np.full((len(one), SPAN), np.iinfo(np.int64).max)
        for m, o in zip(mixed, owners):
            windows[m, :len(o)] = o
        asked = np.flatnonzero(np.isin(run, mixed))
        mask[asked] = (windows[run[asked]] < doc[asked, None]) @ (1 << np.arange(SPAN))
    hit = np.split(np.arange(len(key)), np.cumsum(counts)[:-1])
    return pa.table({"shard": table["shard"], "keys": pa.array([_bytes(key[h]) for h in hit], pa.binary()),
                     "masks": pa.array([_bytes(mask[h].astype(np.uint32)) for h in hit], pa.binary())})


def remove_bytes(shard: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of a shard without the bytes that the answers mark."""
    s = Shard(shard)
    removed = np.zeros(len(s.text) + 1, np.int32)
    keys, masks = _joined(answers, "keys", np.uint64), _joined(answers, "masks", np.uint32)
    if len(keys):
        order = np.argsort(keys)
        keys, masks = keys[order], masks[order]
        own = s.run_keys(np.arange(len(s.first)))
        place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        run = np.flatnonzero(keys[place] == own)
        first_doc = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(first_doc, place[run], s.doc[run])
        windows = s.last[run] - s.first[run] + 1
        mask = np.where(s.doc[run] > first_doc[place[run]], (1 << windows) - 1, masks[place[run]].astype(np.int64))
        for bit in range(SPAN):
            at = s.first[run[mask >> bit & 1 == 1]] + bit
            np.add.at(removed, at, 1)
            np.subtract.at(removed, at + WINDOW, 1)
    gone = np.cumsum(removed[:-1]) > 0
    rows = []
    for i, lo, hi in zip(s.ids, (s.ends - s.sizes).tolist(), s.ends.tolist()):
        out = gone[lo:hi]
        spans = int(np.count_nonzero(out[1:] & ~out[:-1])) + int(len(out) > 0 and out[0])
        rows.append((i, hi - lo, int(out.sum()), spans, s.text[lo:hi][~out].tobytes()))
    return pa.table({n: pa.array([r[c] for r in rows], pa.int64() if c < 4 else pa.binary())
                     for c, n in enumerate(["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])})


def _digest(table: pa.Table) -> pa.Table:
    sums = pa.array([hashlib.sha256(k.as_py()).hexdigest() for k in table["kept"]], pa.string())
    return table.drop_columns(["kept"]).append_column("kept_sha256", sums)


def remove_repeated_bytes(docs: DataFrame, digest: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document.

    ``kept`` is what remains of the UTF-8 text, as bytes, since a cut may fall inside a
    character; with ``digest`` it is replaced by its SHA-256 as ``kept_sha256``. Null
    texts are empty. Rows with the same doc_id never remove each other's text, and rows
    without an id neither lose text nor count as earlier. A document must fit in a task.
    """
    shards = stored(pack(docs), "text-shards")
    total = shards.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    shared = report_anchors(shards, buckets).groupBy("bucket").applyInArrow(shared_anchors, "shard long, anchors binary")
    runs = shards.groupBy("shard").cogroup(shared.groupBy("shard")).applyInArrow(lambda a, b: send_runs(a, b, buckets), RUNS)
    answers = runs.groupBy("bucket").applyInArrow(settle_runs, "shard long, keys binary, masks binary")
    finish = (lambda a, b: _digest(remove_bytes(a, b))) if digest else remove_bytes
    return shards.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(
        finish, "doc_id long, n_bytes long, n_removed long, n_spans long, " + ("kept_sha256 string" if digest else "kept binary"))


def repeated_bytes_report(spark, data_dir: str) -> DataFrame:
    """Bytes and spans removed from every document, and the digest of the bytes that stay."""
    return remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"), digest=True)
