"""From raw documents to a training mix, in five stages that each write what they keep.

``run`` applies the stages to the documents table. Each stage reads the Parquet table that
its predecessor wrote, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.decontaminate import remove_contaminated
from ledgerloom.llm.line_dedup import dedup_lines
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.quality_rules import apply_quality_rules
from ledgerloom.llm.simhash import near_duplicates
from ledgerloom.llm.texts import stored


def _with_text(judged: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The documents' own columns with a new text and its length."""
    new = {"text": F.col(text), "n_chars": F.char_length(text).cast("long")}
    return judged.select(*[new[c].alias(c) if c in new else F.col(c) for c in columns])


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rejected documents; the others lose the lines that fail."""
    return _with_text(apply_quality_rules(docs).where("kept"), "clean_text", docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents repeat out of all but one of them."""
    return _with_text(dedup_lines(docs), "text", docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    first = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.struct("doc_id").alias("_first")).distinct()
    same_row = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return (docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first.doc_id")), "left_semi")
            .withColumn("_nth", F.row_number().over(same_row)).where("_nth = 1").select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words of each remaining document the training mix takes."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
