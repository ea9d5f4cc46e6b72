"""Finding record starts in the middle of files whose records tell their own length.

A record's start is only known once the one before it is read. So that many tasks can read one
file, each chunk first works out where it would hand over to the next chunk for every byte at
which its first record could start; there are no more of them than a record has bytes. Following
these maps from the start of the file, a few hundred bytes per chunk, gives every chunk its true
first record, and the chunks are then read independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.ranges import open_file

#: Length of the record that would start at each byte of some data, 0 where none can.
Lengths = Callable[[bytes], np.ndarray]
CHUNK = "path string, length long, offset long"
_DAMAGED = -1


def hand_overs(lengths: np.ndarray, size: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """For a first record at each of the first ``longest`` bytes: the next chunk's first record, and the records between.

    A start that leads to bytes that are no record hands over nothing (-1). Paths that meet go on as one.
    """
    known: dict[int, tuple[int, int]] = {}
    for start in range(longest):
        at, path = start, []
        while _DAMAGED < at < size and at not in known:
            path.append(at)
            at = at + int(lengths[at]) if at < len(lengths) and lengths[at] else _DAMAGED
        end, n = known[at] if at in known else (at - size if at >= size else _DAMAGED, 0)
        for p in reversed(path):
            known[p] = end, (n := n + 1)
        known.setdefault(start, (start - size, 0))
    return tuple(np.array([known[s][k] for s in range(longest)], np.int64) for k in (0, 1))


def read_chunk(path: str, length: int, offset: int, size: int, longest: int, lengths: Lengths) -> tuple[bytes, np.ndarray]:
    """A chunk with the bytes that its last record may reach beyond it, and the lengths of records that fit the file."""
    with open_file(path) as f:
        data = f.read_at(min(size + longest, length - offset), offset)
    found = lengths(data)
    return data, np.where(np.arange(len(found)) + found <= len(data), found, 0)


def chunk_starts(files: DataFrame, chunk_bytes: int, longest: int, lengths: Lengths) -> DataFrame:
    """(path, length, offset, start, first_id) for every chunk of the files (path, length).

    ``start`` is the offset of the chunk's first record in the chunk and ``first_id`` that
    record's number in the file; start is -1 in chunks behind bytes that are no record. A
    chunk must be at least as long as the longest record.
    """
    chunks = files.where("length > 0").select("path", "length", F.explode(F.expr(f"sequence(0L, length - 1, {chunk_bytes}L)")).alias("offset"))

    def maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for r in b.to_pylist():
                ends = counts = None
                if r["offset"] + chunk_bytes < r["length"]:  # the last chunk hands over to none
                    _, found = read_chunk(r["path"], r["length"], r["offset"], chunk_bytes, longest, lengths)
                    ends, counts = (x.tobytes() for x in hand_overs(found, chunk_bytes, longest))
                rows.append((r["path"], r["length"], r["offset"], ends, counts))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
                [pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary()])], ["path", "length", "offset", "ends", "counts"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, start, first = None, 0, 0
        for b in batches:
            rows = []
            for r in b.to_pylist():
                if r["path"] != path:
                    path, start, first = r["path"], 0, 0
                rows.append((path, r["length"], r["offset"], start, first))
                if r["ends"] is not None and start != _DAMAGED:
                    first += int(np.frombuffer(r["counts"], np.int64)[start])
                    start = int(np.frombuffer(r["ends"], np.int64)[start])
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
                [pa.string()] + [pa.int64()] * 4)], ["path", "length", "offset", "start", "first_id"])

    mapped = chunks.repartition("path", "offset").mapInArrow(maps, CHUNK + ", ends binary, counts binary")
    return mapped.repartition("path").sortWithinPartitions("path", "offset").mapInArrow(follow, CHUNK + ", start long, first_id long")
