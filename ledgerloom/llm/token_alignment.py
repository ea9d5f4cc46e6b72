"""Aligning the tokens of two tokenizers, and counting which of them cover the same text.

A byte-level BPE (A) and a sentencepiece model (B) cut each text in two ways. An A and a B
token are linked where their bytes overlap, and how often a pair of ids is linked in the
whole corpus tells how well the two vocabularies match there.

Token ids are written once, many documents to a row, with the pairs linked there. The different
pairs get a minimal perfect hash, built in slices: levels of bits, where a pair takes the first level at
which no other pair of its slice falls on the same bit, and its number is the count of set
bits before its own. Tasks add up dense vectors of counts under these numbers, which are
summed as a tree. A second pass aligns the documents again and looks the counts up; the pair
kept at each number is compared, since the hash also maps pairs that it was not built for.
Slices go to the tasks in groups of bounded size, with one pass over the ids for each group.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.packing import packed, unpacked
from ledgerloom.llm.texts import stored

SPACE = "\u2581"
VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 1 << 20
SLICE_PAIRS = 1 << 16
SLICES_AT_ONCE = 64  # what one broadcast holds: about 4 million pairs, 16 bytes each
SUMMED_AT_ONCE = 64
_MIX = np.uint64(0x9E3779B97F4A7C15)

TOKENS = "block long, ids array<long>, n_a array<long>, n_b array<long>, a binary, b binary"
BLOCK = TOKENS + ", pairs binary, times binary"  # the different pairs of the block, and how often each is linked


class Vocabularies:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves; the others follow 255
        letters = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*plain}))}
        with open(byte_level, encoding="utf-8") as f:
            model = json.load(f)
        special = {t["content"] for t in model.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        piece = lambda i: self.b.id_to_piece(i)
        self.bytes_b = [bytes([int(piece(i)[3:-1], 16)]) if self.b.is_byte(i) else piece(i).replace(SPACE, " ").encode()
                        for i in range(self.b.get_piece_size())]
        self.size_a, self.size_b = (np.array([len(t) for t in x]) for x in (self.bytes_a, self.bytes_b))


    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both encodings of a text after a space; none where one of them does not give the text back."""
        whole = b" " + text.encode()
        a, b = np.array(self.a.encode_ordinary(" " + text), np.uint32), self.b.encode(text)
        # Byte-level tokens only differ from the text if it could not be written as bytes, and then in length.
        same = text and self.size_a[a].sum() == len(whole) and b"".join(map(self.bytes_b.__getitem__, b)) == whole
        return (a, np.array(b, np.uint32)) if same else (a[:0], a[:0])


@lru_cache(maxsize=2)
def load_vocabularies(byte_level: str, pieces: str) -> Vocabularies:
    return Vocabularies(byte_level, pieces)


def encode_blocks(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """The token ids of both tokenizers, about a megabyte of text to a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies, task, made = load_vocabularies(*paths), TaskContext.get().partitionId(), 0
        ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            tokens = [vocabularies.encode(t) for t in texts]
            flat = [packed(np.concatenate(x)) for x in zip(*tokens)]
            row = {"block": task << 32 | made, "ids": ids, "n_a": [len(a) for a, _ in tokens], "n_b": [len(b) for _, b in tokens],
                   "a": flat[0], "b": flat[1]}
            pairs, times = np.unique(Alignment(row, vocabularies).pairs, return_counts=True)
            squeezed = zstandard.ZstdCompressor(level=1).compress
            return pa.RecordBatch.from_pydict({k: [v] for k, v in (row | {"pairs": squeezed(pairs.tobytes()), "times": packed(times)}).items()})

        for batch in batches:
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(i)
                texts.append(t.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK_CHARS:
                    yield block()
                    made, ids, texts, size = made + 1, [], [], 0
        if ids:
            yield block()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCK)


class Alignment:
    """The links of a block: its tokens' ends cut the text into stretches, each of one A and one B token."""

    def __init__(self, row: dict, vocabularies: Vocabularies):
        self.a, self.b = (unpacked(row[c]).astype(np.int64) for c in ("a", "b"))
        end_a, end_b = np.cumsum(vocabularies.size_a[self.a]), np.cumsum(vocabularies.size_b[self.b])
        ended = np.zeros(int(end_a[-1]) + 1 if len(end_a) else 0, np.int8)
        ended[end_a] = 1
        ended[end_b] += 2
        self.cuts = np.flatnonzero(ended)
        ended = ended[self.cuts]
        self.ends_a, self.ends_b, self.both = (ended & 1).astype(bool), ended > 1, ended == 3
        self.until_a, self.until_b = np.cumsum(self.ends_a), np.cumsum(self.ends_b)
        self.pairs = self.b[self.until_b - self.ends_b] * len(vocabularies.bytes_a) + self.a[self.until_a - self.ends_a]
        self.n_a, self.n_b = np.array(row["n_a"], np.int64), np.array(row["n_b"], np.int64)
        self.doc_end = np.concatenate([[0], end_a])[np.cumsum(self.n_a)]

    def per_document(self, places: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        """How many of the ascending places lie in each document, or the sum of the values there."""
        until = np.searchsorted(places, self.doc_end, side="right")
        return np.diff(until if values is None else np.concatenate([[0], np.cumsum(values)])[until], prepend=0)

    def digests(self) -> list[str]:
        """SHA-256 of each document's groups, ``a1,a2|b1;a3|b2,b3``; empty for documents without tokens."""
        group = np.cumsum(self.both) - self.both
        # Before an A token stand the B tokens of earlier groups, before a B token the A tokens up to its own group.
        earlier_b, own_a = np.concatenate([[0], self.until_b[self.both]])[group[self.ends_a]], self.until_a[self.both][group[self.ends_b]]
        tokens = np.empty(len(self.a) + len(self.b), np.int64)
        tokens[np.arange(len(self.a)) + earlier_b] = 3 * self.a + self.both[self.ends_a]
        tokens[np.arange(len(self.b)) + own_a] = 3 * self.b + 2 * self.both[self.ends_b]
        written, out, ends = _written(max(int(self.a.max(initial=0)), int(self.b.max(initial=0)))), [], np.cumsum(self.n_a + self.n_b).tolist()
        for lo, hi in zip([0, *ends], ends):
            text = "".join(map(written.__getitem__, tokens[lo:hi].tolist()))[:-1]
            out.append(hashlib.sha256(text.encode()).hexdigest() if hi > lo else "")
        return out


@lru_cache(maxsize=1)
def _numbers(power: int) -> list[str]:
    return [f"{i}{mark}" for i in range(1 << power) for mark in ",|;"]


def _written(largest: int) -> list[str]:
    """Decimal ids followed by each of the three separators."""
    return _numbers(max(16, largest.bit_length()))


def _hashed(pairs: np.ndarray, level: int) -> np.ndarray:
    h = (pairs.astype(np.uint64) + np.uint64(level + 1)) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def build_slice(pairs: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """A minimal perfect hash of different pairs: the size of each level, all bits, and the pairs by number."""
    sizes, bits, order, level = [], [np.empty(0, bool)], [pairs[:0]], 0
    while len(pairs):
        size = 2 * len(pairs)
        at = (_hashed(pairs, level) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        order.append(pairs[placed][np.argsort(at[placed])])
        sizes.append(size)
        bits.append(alone)
        pairs, level = pairs[~placed], level + 1
    return sizes, np.concatenate(bits), np.concatenate(order)


class PairNumbers:
    """Numbers from 0 for the pairs of some slices."""

    def __init__(self, rows: list, slices: int, tokens_a: int):
        self.slices, self.tokens_a = slices, tokens_a
        levels = max((len(r["sizes"]) for r in rows), default=0)
        self.size, self.start = np.zeros((slices, levels), np.int64), np.zeros((slices, levels), np.int64)
        used = 0
        for r in rows:
            sizes = np.array(r["sizes"])
            self.size[r["slice"], :len(sizes)], self.start[r["slice"], :len(sizes)] = sizes, used + np.cumsum(sizes) - sizes
            used += sizes.sum()
        bits = np.concatenate([np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=sum(r["sizes"])) for r in rows])
        self.words = np.packbits(np.concatenate([bits, np.zeros(-len(bits) % 64, np.uint8)]), bitorder="little").view(np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)
        self.pairs = np.concatenate([np.frombuffer(r["pairs"], np.int64) for r in rows])

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The number of each pair, or -1 for a pair of other slices."""
        out, open_ = np.full(len(pairs), -1), np.arange(len(pairs))
        slice_ = slice_of(pairs, self.tokens_a, self.slices)
        for level in range(self.size.shape[1]):
            open_ = open_[self.size[slice_[open_], level] > 0]
            s = slice_[open_]
            at = self.start[s, level] + (_hashed(pairs[open_], level) % self.size[s, level].astype(np.uint64)).astype(np.int64)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)) == 1
            below = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            out[open_[hit]] = self.before[at[hit] >> 6] + np.bitwise_count(below)
            open_ = open_[~hit]
        found = np.flatnonzero(out >= 0)
        out[found[self.pairs[out[found]] != pairs[found]]] = -1
        return out


def slice_of(pairs: np.ndarray, tokens_a: int, slices: int) -> np.ndarray:
    """All pairs of one B token are in the same slice."""
    return (_hashed(pairs // tokens_a, 0) % np.uint64(slices)).astype(np.int64)


def _pairs(x: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(x), np.int64)


def distinct_pairs(blocks: DataFrame) -> DataFrame:
    """Every pair of linked ids once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.empty(0, np.int64)
        for b in batches:
            for own in b.column(0):
                pairs = np.union1d(pairs, _pairs(own.as_py()))
                if len(pairs) >= SLICES_AT_ONCE * SLICE_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs)], ["pair"])
                    pairs = pairs[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs)], ["pair"])

    return blocks.select("pairs").mapInArrow(run, "pair long").distinct()


def number_pairs(pairs: DataFrame, slices: int, tokens_a: int) -> DataFrame:
    """(slice, sizes, bits, pairs): the minimal perfect hash of each slice."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array(slice_of(b.column(0).to_numpy(), tokens_a, slices)), b.column(0)], ["slice", "pair"])

    def build(table: pa.Table) -> pa.Table:
        sizes, bits, order = build_slice(table["pair"].to_numpy())
        return pa.table({"slice": table["slice"][:1], "sizes": pa.array([sizes], pa.list_(pa.int64())),
                         "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()), "pairs": pa.array([order.tobytes()], pa.binary())})

    return pairs.mapInArrow(place, "slice long, pair long").groupBy("slice").applyInArrow(
        build, "slice long, sizes array<long>, bits binary, pairs binary")


def count_pairs(blocks: DataFrame, numbers) -> np.ndarray:
    """How many links hold each numbered pair; ``numbers`` is a broadcast PairNumbers."""
    squeezed = lambda x: zstandard.ZstdCompressor(level=1).compress(x.tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(numbers.value.pairs), np.int64)
        for b in batches:
            for pairs, times in zip(*(c.to_pylist() for c in b.columns)):
                number = numbers.value.of(_pairs(pairs))
                total[number[number >= 0]] += unpacked(times)[number >= 0]
        for lo in range(0, len(total) if total.any() else 0, SLICE_PAIRS):
            yield pa.RecordBatch.from_pydict({"first": [lo], "part": [TaskContext.get().partitionId()], "counts": [squeezed(total[lo:lo + SLICE_PAIRS])]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zstandard.ZstdDecompressor().decompress(x.as_py()), np.int64) for x in table["counts"])
        return pa.table({"first": table["first"][:1], "part": table["part"][:1], "counts": pa.array([squeezed(total)], pa.binary())})

    kind = "first long, part long, counts binary"
    vectors = blocks.select("pairs", "times").mapInArrow(run, kind).groupBy("first", F.expr(f"part div {SUMMED_AT_ONCE}")).applyInArrow(lambda _, t: add(t), kind)
    out = np.zeros(len(numbers.value.pairs), np.int64)
    for r in vectors.groupBy("first").applyInArrow(add, kind).toLocalIterator():
        part = np.frombuffer(zstandard.ZstdDecompressor().decompress(bytes(r["counts"])), np.int64)
        out[r["first"]:r["first"] + len(part)] = part
    return out


ALIGNED = ("block long, at int, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


def look_up(blocks: DataFrame, paths: tuple[str, str], numbers, counts, describe: bool) -> DataFrame:
    """Per document, what the numbered pairs add to n_best and count_sum; the other columns only if asked to ``describe``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, best = counts.value
        for b in batches:
            for row in b.to_pylist():
                x = Alignment(row, load_vocabularies(*paths))
                pairs, link = np.unique(x.pairs, return_inverse=True)
                number = numbers.value.of(pairs)
                known = number >= 0
                own = [x.per_document(x.cuts, np.where(known, v[number], 0)[link]) if len(pairs) else np.zeros(len(row["ids"]), int) for v in (best, times)]
                whole = [x.n_a, x.n_b, x.per_document(x.cuts[x.both]), x.per_document(x.cuts)] if describe else [0 * x.n_a] * 4
                digests = x.digests() if describe else [None] * len(row["ids"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]] * len(digests), pa.int64()), pa.array(range(len(digests)), pa.int32()), pa.array(row["ids"], pa.int64()),
                     *(pa.array(v.astype(np.int64)) for v in whole + own), pa.array(digests, pa.string())],
                    [c.split()[0] for c in ALIGNED.split(", ")])

    return blocks.drop("pairs", "times").mapInArrow(run, ALIGNED)


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common its matches are in the corpus.

    Returns doc_id, the tokens n_a and n_b, n_groups (stretches between byte offsets where both
    end a token), n_links (pairs of tokens whose bytes overlap), n_best (links whose pair of ids
    is the most frequent one of its B id, ties included), count_sum (over the links, how often
    their pair is linked in the corpus) and groups_sha256. Texts are encoded after a space.
    Null and empty texts, and texts that a tokenizer does not give back exactly, have no tokens:
    zeros and an empty digest. Repeated rows count each time. The vocabulary files lie in
    ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    paths = tuple(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], v) for v in VOCABULARIES)
    tokens_a, context = len(load_vocabularies(*paths).bytes_a), docs.sparkSession.sparkContext
    blocks = stored(encode_blocks(docs, paths), "token-blocks")
    pairs = stored(distinct_pairs(blocks), "token-pairs")
    slices = 1 + pairs.count() // SLICE_PAIRS
    hashes = stored(number_pairs(pairs, slices, tokens_a), "pair-numbers")
    parts = []
    for lo in range(0, slices, SLICES_AT_ONCE):
        rows = hashes.where(F.col("slice").between(lo, lo + SLICES_AT_ONCE - 1)).collect()
        if not rows:
            continue
        index = PairNumbers(rows, slices, tokens_a)
        numbers = context.broadcast(index)
        times = count_pairs(blocks, numbers)
        best = np.zeros(int(index.pairs.max()) // tokens_a + 1, np.int64)
        np.maximum.at(best, index.pairs // tokens_a, times)
        parts.append(look_up(blocks, paths, numbers, context.broadcast((times, times == best[index.pairs // tokens_a])), describe=not parts))
    if not parts:  # no document has tokens
        return blocks.select(F.explode("ids").alias("doc_id"), *[F.lit(0).cast("long").alias(c) for c in
                             ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")], F.lit("").alias("groups_sha256"))
    if len(parts) == 1:
        return parts[0].drop("block", "at")
    sums = [F.sum(c).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return reduce(DataFrame.union, parts).groupBy("block", "at").agg(
        F.first("doc_id").alias("doc_id"), *sums, F.max("groups_sha256").alias("groups_sha256")).drop("block", "at")


def token_alignment_report(spark, data_dir: str) -> DataFrame:
    """Alignment of the default pair of tokenizers over every document."""
    return align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
