"""Collocations of two to four words, found by partitioned (SON) phrase mining.

Documents are packed into shards of one language each. Every shard is mined completely at a
local support in proportion to its share of the language's words, and reports its frequent
phrases as hashes. Buckets of hashes unite the reports: a phrase can
only be frequent if what was reported, plus what the other shards may have held back,
reaches the support. Each shard is told which of its phrases are left and counts them word
by word, and the sum of these counts is exact.

All shards of a language together hold back at most a quarter of the support, which keeps the
union close to the truth. A shard's share falls as the corpus grows, and soon its local support
is 1 and the reports alone decide. They are sorted 32-bit offsets inside a bucket, about two
bytes for each different phrase of a shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.packing import packed, sorted_packed, sorted_unpacked, unpacked
from ledgerloom.llm.texts import stored

LONGEST = 4
SHARD_BYTES = 8 << 20
BUCKET_WORDS = 2 << 20  # words of a language per bucket of phrase hashes
NO_LANGUAGE = "und"
HELD_BACK = 0.25  # of the support, by all shards of a language together
#: A-Z to lower case, tabs to spaces, and every character that ends a piece to a line feed.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)

SHARD = "shard long, lang string, n_words long, text binary"


class Words:
    """The words of a shard as numbers into its vocabulary, with the piece each stands in."""

    def __init__(self, text: bytes):
        letters = np.frombuffer(text, np.uint8)
        inside = np.concatenate([[False], (letters != 32) & (letters != 10), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters[inside[1:-1]])])
        coded = words.dictionary_encode()
        self.vocabulary, self.word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        self.piece = np.cumsum(letters == 10, dtype=np.int32)[starts]

    def keys(self, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of one word, two words and so on: where they start, and their bucket and hash in it."""
        one = np.array([xxhash.xxh64_intdigest(w) for w in self.vocabulary.to_pylist()], np.uint64)[self.word]
        h = np.zeros(len(one), np.uint64)
        for n in range(1, LONGEST + 1):
            h = (h[:len(one) - n + 1] ^ one[n - 1:]) * _MIX
            h ^= h >> np.uint64(29)
            at = np.flatnonzero(self.piece[n - 1:] == self.piece[:len(h)])
            yield at, ((h[at] >> _HALF) % np.uint64(buckets)) << _HALF | h[at] & _LOW

    def count(self, at: np.ndarray, n: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The different phrases of ``n`` words that start at the given places, how often each does, and which place was its first."""
        kind = self.word[at]
        for k in range(1, n):
            _, kind = np.unique(kind * len(self.vocabulary) + self.word[at + k], return_inverse=True)
        _, one, times = np.unique(kind, return_index=True, return_counts=True)
        parts = [self.vocabulary.take(pa.array(self.word[at[one] + k])) for k in range(n)]
        return (pc.binary_join_element_wise(*parts, b" ") if n > 1 else parts[0]).cast(pa.string()), times, one


def pack(docs: DataFrame) -> DataFrame:
    """Texts joined into shards of one language, compressed, with only spaces and line feeds between words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, texts, size = TaskContext.get().partitionId(), 0, defaultdict(list), defaultdict(int)

        def shard(lang: str) -> pa.RecordBatch:
            nonlocal made
            text, made = b"\n".join(texts.pop(lang)), made + 1
            size.pop(lang)
            return pa.RecordBatch.from_pydict({"shard": [task << 32 | made], "lang": [lang], "n_words": [len(text.split())],
                                               "text": [zstandard.ZstdCompressor(level=3).compress(text)]})

        for b in batches:
            for lang, text in zip(b.column(0).to_pylist(), b.column(1).cast(pa.binary())):
                texts[lang].append((text.as_py() or b"").translate(_PLAIN))
                size[lang] += len(texts[lang][-1]) + 1
                if size[lang] >= SHARD_BYTES:
                    yield shard(lang)
                elif sum(size.values()) >= 2 * SHARD_BYTES:  # many languages at once
                    yield shard(max(size, key=size.get))
        for lang in list(texts):
            yield shard(lang)

    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").mapInArrow(run, SHARD)


def _words(text: bytes) -> Words:
    return Words(zstandard.ZstdDecompressor().decompress(text))


REPORTS = "lang string, bucket long, missing long, shard long, support long, hashes binary, times binary"


def mine(shards: DataFrame) -> DataFrame:
    """The locally frequent phrases of each shard by bucket, with their occurrences beyond the local support, from 1.

    A shard that holds phrases back has a row for every bucket, to be told all candidates.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                key = np.concatenate([k for _, k in _words(row["text"]).keys(row["buckets"])])
                key, times = np.unique(key, return_counts=True)
                key, times = key[times >= row["support"]], times[times >= row["support"]] - row["support"] + 1
                bucket = (key >> _HALF).astype(np.int64)
                named = np.arange(row["buckets"]) if row["support"] > 1 else np.unique(bucket)
                cuts, n = np.searchsorted(bucket, named), len(named)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["lang"]] * n, pa.string()), pa.array(named),
                     *(pa.array([row[c]] * n, pa.int64()) for c in ("missing", "shard", "support")),
                     pa.array([sorted_packed(x & _LOW) for x in np.split(key, cuts[1:])][:n], pa.binary()),
                     pa.array([packed(x) for x in np.split(times, cuts[1:])][:n], pa.binary())],
                    ["lang", "bucket", "missing", "shard", "support", "hashes", "times"])

    return shards.select("shard", "lang", "text", "buckets", "support", "missing").mapInArrow(run, REPORTS)


def unite(reports: pa.Table) -> pa.Table:
    """For one bucket: the phrases that may reach the global support, for each shard that reported them or may have held them back."""
    hashes = [sorted_unpacked(x) for x in reports["hashes"].to_pylist()]
    times = np.concatenate([unpacked(x) for x in reports["times"].to_pylist()])
    phrases, phrase = np.unique(np.concatenate(hashes), return_inverse=True)
    left = np.bincount(phrase, weights=times, minlength=len(phrases)) >= reports["missing"][0].as_py()
    own = np.split(left[phrase], np.cumsum([len(h) for h in hashes])[:-1])
    kept = [phrases[left] if support > 1 else h[k] for h, k, support in zip(hashes, own, reports["support"].to_pylist())]
    out = pa.table({"shard": reports["shard"], "bucket": reports["bucket"], "hashes": pa.array([sorted_packed(k) for k in kept], pa.binary())})
    return out.filter(pa.array([len(k) > 0 for k in kept]))


COUNTS = "lang string, bucket long, phrases string, times binary"


def count_candidates(shard: pa.Table, candidates: pa.Table) -> pa.Table:
    """How often each phrase that may be frequent occurs in a shard: by bucket, the phrases on a line each, and their counts."""
    phrases, times, buckets = [pa.array([], pa.string())], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    if len(candidates) and len(shard):
        wanted = np.sort(np.concatenate([np.uint64(b) << _HALF | sorted_unpacked(h) for b, h in
                                         zip(candidates["bucket"].to_pylist(), candidates["hashes"].to_pylist())]))
        words = _words(shard["text"][0].as_py())
        for n, (at, key) in enumerate(words.keys(shard["buckets"][0].as_py()), 1):
            hit = wanted[np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)] == key
            phrase, count, first = words.count(at[hit], n)
            phrases.append(phrase)
            times.append(count)
            buckets.append((key[hit][first] >> _HALF).astype(np.int64))
    bucket = np.concatenate(buckets)
    order = np.argsort(bucket, kind="stable")
    named, starts = np.unique(bucket[order], return_index=True)
    lists = pa.ListArray.from_arrays(np.append(starts, len(bucket)).astype(np.int32), pa.concat_arrays(phrases).take(pa.array(order)))
    return pa.table({"lang": pa.array([shard["lang"][0].as_py()] * len(named) if len(named) else [], pa.string()), "bucket": named,
                     "phrases": pc.binary_join(lists, "\n"),
                     "times": pa.array([packed(x) for x in np.split(np.concatenate(times)[order], starts[1:])][:len(named)], pa.binary())})


def add_counts(counts: pa.Table, min_count: int) -> pa.Table:
    """For one bucket: the phrases that occur ``min_count`` times in all shards together."""
    phrases = pc.split_pattern(counts["phrases"].combine_chunks(), "\n").flatten().dictionary_encode()
    total = np.zeros(len(phrases.dictionary), np.int64)
    np.add.at(total, phrases.indices.to_numpy(), np.concatenate([unpacked(x) for x in counts["times"].to_pylist()]).astype(np.int64))
    kept = np.flatnonzero(total >= min_count)
    return pa.table({"lang": pa.array([counts["lang"][0].as_py()] * len(kept), pa.string()),
                     "phrase": phrases.dictionary.take(pa.array(kept)), "times": total[kept]})


def frequent_phrases(docs: DataFrame, min_count: int = 30) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, times) of all phrases of one to four words that occur ``min_count`` times, and (lang, n) of all words."""
    shards = stored(pack(docs), "phrase-shards")
    words = stored(shards.groupBy("lang").agg(F.sum("n_words").alias("n")), "words-per-language")
    support = (1 + F.coalesce(F.floor(F.lit(HELD_BACK * min_count) * F.try_divide("n_words", "n")), F.lit(0))).cast("long")
    known = shards.join(words, "lang").withColumns({"support": support, "buckets": F.expr(f"1 + n div {BUCKET_WORDS}")})
    # What the shards of a language may keep back in all lowers the sum that reports must reach.
    missing = stored(known.groupBy("lang").agg((min_count - F.sum(F.col("support") - 1)).alias("missing")), "missing-support")
    candidates = mine(known.join(missing, "lang")).groupBy("lang", "bucket").applyInArrow(unite, "shard long, bucket long, hashes binary")
    counted = known.select("shard", "lang", "text", "buckets").groupBy("shard").cogroup(candidates.groupBy("shard")).applyInArrow(
        count_candidates, COUNTS)
    frequent = counted.groupBy("lang", "bucket").applyInArrow(lambda t: add_counts(t, min_count), "lang string, phrase string, times long")
    return stored(frequent, "frequent-phrases"), words


def collocations(docs: DataFrame, min_count: int = 30, absorbed_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line breaks, and into words
    at spaces and tabs. A phrase of two to four words that occurs ``a >= min_count`` times
    within pieces scores floor(2000000 a / (l + r)), where l and r count its two parts at the
    cut that gives the lowest score, the first such cut on ties. It is left out where a longer
    phrase that holds it has at least ``absorbed_percent`` of its occurrences. n counts the
    language's words. Null texts are empty, a null language is ``und``, and repeated rows
    count each time. Ties in score go to the larger a, then to the smaller phrase in bytes.
    """
    frequent, total = frequent_phrases(docs, min_count)
    phrases = frequent.select("lang", "phrase", F.col("times").alias("a"), F.split("phrase", " ").alias("w")).where("size(w) > 1")
    parts = phrases.select("lang", "phrase", "a", F.explode(F.expr("""flatten(transform(sequence(1, size(w) - 1), k -> array(
        struct(k, true AS first, array_join(slice(w, 1, k), ' ') AS part),
        struct(k, false AS first, array_join(slice(w, k + 1, size(w)), ' ') AS part))))""")).alias("p")).select("lang", "phrase", "a", "p.*")
    cuts = (parts.join(frequent.withColumnRenamed("phrase", "part"), ["lang", "part"])
            .groupBy("lang", "phrase", "a", "k").agg(F.expr("max(times) FILTER (WHERE first)").alias("l"), F.expr("max(times) FILTER (WHERE NOT first)").alias("r"))
            .withColumn("score", F.expr("2000000 * CAST(a AS DECIMAL(20, 0)) div (CAST(l AS DECIMAL(20, 0)) + r)"))
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    longer = phrases.where("size(w) > 2").select("lang", F.explode(F.expr("""flatten(transform(sequence(2, size(w) - 1), n ->
        transform(sequence(1, size(w) - n + 1), i -> array_join(slice(w, i, n), ' '))))""")).alias("phrase"), F.col("a").alias("longer"))
    kept = cuts.join(longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left").where(
        F.expr(f"longer IS NULL OR 100 * CAST(longer AS DECIMAL(20, 0)) < {absorbed_percent} * CAST(a AS DECIMAL(20, 0))"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_report(spark, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))


COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, row_number() OVER () AS piece, unnest(string_split_regex(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS body
  FROM documents),
worded AS (SELECT lang, regexp_extract_all(body, '[^\x20\x09]+') AS w FROM pieces),
totals AS (SELECT lang, sum(len(w))::BIGINT AS n FROM worded GROUP BY lang),
f AS (
  SELECT lang, array_to_string(w[i:i + m - 1], ' ') AS phrase, m, count(*) AS times
  FROM (SELECT lang, w, m, unnest(range(1, len(w) - m + 2)) AS i FROM worded, range(1, 5) AS t(m) WHERE len(w) >= m)
  GROUP BY ALL HAVING count(*) >= 30),
c AS (SELECT lang, phrase, m, times AS a, string_split(phrase, ' ') AS w FROM f WHERE m > 1),
cuts AS (
  SELECT c.lang, c.phrase, a, k, l.times AS l, r.times AS r, (2000000::HUGEINT * a // (l.times::HUGEINT + r.times))::BIGINT AS score
  FROM (SELECT *, unnest(range(1, m)) AS k FROM c) c
  JOIN f l ON l.lang = c.lang AND l.phrase = array_to_string(w[:k], ' ')
  JOIN f r ON r.lang = c.lang AND r.phrase = array_to_string(w[k + 1:], ' ')),
cut AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
held AS (
  SELECT lang, array_to_string(w[i:i + s - 1], ' ') AS phrase, max(a) AS longer
  FROM (SELECT *, unnest(range(1, m - s + 2)) AS i FROM (SELECT *, unnest(range(2, m)) AS s FROM c))
  GROUP BY ALL)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank, phrase, a, l, r, n, score
FROM cut JOIN totals USING (lang) LEFT JOIN held USING (lang, phrase)
WHERE longer IS NULL OR 100::HUGEINT * longer < 80::HUGEINT * a
QUALIFY rank <= 2000
"""
