"""Removing lines that many documents repeat, with one keep bitmap per document.

Every long line becomes a 128-bit hash of its trimmed, lower-cased form. The hashes
are range-partitioned and sorted by (hash, document, position), so a line found in a
third of all documents spreads over many partitions. Each partition streams past its
rows and passes on only the first few documents of a hash, which decide whether the
line is frequent and which document keeps it. The decisions return to the documents
as sparse bitmaps of line positions; no text is shuffled to find them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.texts import SPACE_CHARS, ascii_lower, let, lines_of, stored

LINE = ["h1", "h2"]
DOC = ["doc_id", "text_hash"]


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same: trimmed and A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(SPACE_CHARS)))


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per long line: hash of its key, document and position in the document."""
    keyed = F.transform(lines_of(F.col("text")), lambda line, i: let(
        line_key(line), lambda k: F.struct(
            F.when(F.char_length(k) >= min_chars, F.xxhash64(k)).alias("h1"),
            F.xxhash64(F.lit(1), k).alias("h2"), i.cast("int").alias("pos"))))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.explode(F.filter(keyed, lambda x: x["h1"].isNotNull())).alias("x"))
            .select("doc_id", "text_hash", "x.*"))


def dropped_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines each document loses, as (doc_id, text_hash, n_dropped, words).

    A line of at least ``min_chars`` code points whose key occurs in at least
    ``min_docs`` documents stays only in the document with the largest id. ``words``
    lists the non-empty 64-bit words of the document's bitmap of dropped positions as
    (word, bits). Documents that lose nothing have no row. Rows with the same doc_id
    are one document for counting; a null doc_id is smaller than any other.
    """
    lines = stored(_long_lines(docs, min_chars), "line-hashes")
    by_doc = Window.partitionBy(*LINE).orderBy(F.desc_nulls_last("doc_id"))
    frequent = (lines.select(*LINE, "doc_id", "pos")
                .repartitionByRange(*LINE, F.desc_nulls_last("doc_id"), "pos")
                .sortWithinPartitions(*LINE, F.desc_nulls_last("doc_id"), "pos")
                .dropDuplicates([*LINE, "doc_id"]).drop("pos")
                .withColumn("nth", F.row_number().over(by_doc)).where(F.col("nth") <= min_docs)
                .groupBy(*LINE).agg(F.max("nth").alias("docs"), F.max("doc_id").alias("keeper"))
                .where(F.col("docs") >= min_docs).select(*LINE, "keeper"))
    # Written first, so the join can split the rows of a very frequent line over tasks.
    dropped = (lines.join(stored(frequent, "frequent-lines"), LINE)
               .where(F.col("keeper").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("keeper"))))
    return (dropped.groupBy(*DOC, F.shiftright("pos", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, pos & 63)")).alias("bits"))
            .groupBy(*DOC).agg(F.sum(F.bit_count("bits")).cast("long").alias("n_dropped"),
                               F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words")))


def _dropped_positions(words: Column) -> Column:
    """The set positions of a sparse bitmap, ascending."""
    return F.flatten(F.transform(words, lambda w: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(63)),
                 lambda b: F.getbit(w["bits"], b) == 1), lambda b: w["word"] * 64 + b)))


def _without(lines: Column, positions: Column) -> Column:
    """``lines`` without the given ascending positions, copied in slices between them."""
    return let(F.concat(F.array(F.lit(-1)), positions, F.array(F.size(lines))), lambda p: F.flatten(
        F.transform(F.sequence(F.lit(1), F.size(p) - 1),
                    lambda i: F.slice(lines, p[i - 1] + 2, p[i] - p[i - 1] - 1))))


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The documents with repeated lines removed (see ``dropped_line_bitmaps``).

    Keeps every row and column and adds ``n_lines`` (before dropping) and ``n_dropped``.
    A null text counts as one empty line and becomes an empty text.
    """
    bitmaps = dropped_line_bitmaps(docs, min_chars, min_docs).select(
        F.struct("doc_id", "text_hash").alias("_doc"), F.col("n_dropped").alias("_n"), F.col("words").alias("_words"))
    kept = let(lines_of(F.col("text")), lambda a: F.struct(
        F.size(a).cast("long").alias("n_lines"),
        F.when(F.col("_n").isNull(), F.coalesce(F.col("text"), F.lit(""))).otherwise(
            F.array_join(_without(a, _dropped_positions(F.col("_words"))), "\n")).alias("text")))
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = docs.withColumn("_sig", F.xxhash64("text")).join(
        bitmaps, F.col("doc_id").eqNullSafe(F.col("_doc.doc_id")) & (F.col("_sig") == F.col("_doc.text_hash")), "left")
    return (joined.withColumn("_kept", kept)
            .select(*others, F.col("_kept.text").alias("text"), F.col("_kept.n_lines").alias("n_lines"),
                    F.coalesce("_n", F.lit(0)).cast("long").alias("n_dropped")))


def line_dedup_report(spark, data_dir: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped, and the digest of the text that stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
