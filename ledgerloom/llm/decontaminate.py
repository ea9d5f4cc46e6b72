"""Finding benchmark items in documents, allowing for a few edits.

An item that occurs with at most k edits, cut into k + 1 pieces, has at least one piece
that occurs unchanged. One automaton finds all pieces of all items in a single pass over
a document, and Myers' bit-parallel edit distance checks the text around each hit. Case
and punctuation do not count: both sides are reduced to lower-case words first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

_NOT_WORD = re.compile(r"[\W_]+")
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 4 << 20


def normal(text: str | None) -> str:
    """Lower-case words joined by single spaces."""
    return _NOT_WORD.sub(" ", (text or "").lower()).strip()


def whole_words(item: str) -> str:
    """The item with a space at each end, but none beside scripts that write no spaces (from Thai on)."""
    return " " * (item[0] < "\u0e00") + item + " " * (item[-1] < "\u0e00")


def edit_distance_within(item: str, text: str) -> int:
    """The fewest edits that turn ``item`` into some substring of ``text``."""
    at: dict[str, int] = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score, best = full, 0, len(item), len(item)
    for c in text:
        eq = at.get(c, 0)
        same_col = eq | down
        same_row = (((eq & up) + up) ^ up) | eq
        right_up = down | ~(same_row | up) & full
        right_down = up & same_row
        if right_up & top:
            score += 1
        elif right_down & top:
            score -= 1
            best = min(best, score)
        right_up = right_up << 1 & full
        up = right_down << 1 & full | ~(same_col | right_up) & full
        down = right_up & same_col
    return best


class ItemFinder:
    """All items of one block of the benchmark, ready to be looked up in documents as whole words."""

    def __init__(self, items: list[tuple], error_rate: float):
        self.items = [(i, whole_words(n), int(len(n) * error_rate)) for i, t in items if (n := normal(t))]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for at, (_, text, errors) in enumerate(self.items):
            cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
            for lo, hi in zip(cuts, cuts[1:]):
                pieces.setdefault(text[lo:hi], []).append((at, lo))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, (len(piece), uses))
        self.pieces.make_automaton()

    def find(self, text: str | None) -> dict:
        """Item id -> fewest edits, for the items that occur in ``text`` within their budget."""
        found: dict = {}
        if not self.items:
            return found
        text, seen = f" {normal(text)} ", set()
        for end, (length, uses) in self.pieces.iter(text):
            for at, offset in uses:
                start = end + 1 - length - offset
                item_id, item, errors = self.items[at]
                if (at, start) in seen or found.get(item_id, errors + 1) == 0:
                    continue
                seen.add((at, start))
                d = edit_distance_within(item, text[max(0, start - errors):start + len(item) + errors])
                if d <= errors:
                    found[item_id] = min(d, found.get(item_id, d))
        return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """The benchmark's (item_id, text) in blocks of bounded size, each sent to all tasks."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    n = 1 + chars // BLOCK_CHARS
    for k in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """(doc_id, item_id, edits) for each document that holds a benchmark item.

    ``edits`` is the fewest edits between the item and any part of the document, at most
    ``error_rate`` of the item's length. Null and empty texts hold nothing, and null or
    empty items are nowhere. Repeated documents repeat their rows. A benchmark larger
    than ``BLOCK_CHARS`` is looked up in several passes.
    """
    types = StructType([docs.schema["doc_id"], benchmark.schema["item_id"], StructField("edits", IntegerType())])
    out_type = to_arrow_schema(types)
    out = None
    for items in _blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(items, error_rate)
            for b in batches:
                rows = [(d, i, n) for d, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist())
                        for i, n in sorted(finder.find(t).items(), key=str)]
                yield pa.RecordBatch.from_pylist([dict(zip(out_type.names, r)) for r in rows], out_type)

        part = docs.select("doc_id", "text").mapInArrow(run, types)
        out = part if out is None else out.union(part)
    return out


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; nothing is shuffled."""
    text_at = docs.columns.index("text")
    for items in _blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(items, error_rate)
            for b in batches:
                yield b.filter(pa.array([not finder.find(t) for t in b.column(text_at).to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def contamination_report(spark, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return benchmark_matches(read("documents"), read("benchmark"))
