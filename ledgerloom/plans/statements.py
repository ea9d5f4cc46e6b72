"""Account statement documents: validated load and per-account totals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.tables import read_table
from ledgerloom.session import new_work_dir
from ledgerloom.sources.xml import failed_statements, parse_statement_docs, statement_rows, write_statement_xsd


@dataclass
class StatementLoad:
    """The loaded rows, and the files that failed validation (written beside them)."""

    rows: DataFrame
    failures: DataFrame
    path: str


def load_statements(spark: SparkSession, docs: DataFrame, out_dir: str) -> StatementLoad:
    """Parse and validate statement documents once; keep the parsed table and the failure report."""
    parsed_path, failed_path = f"{out_dir}/parsed", f"{out_dir}/failed_files"
    parse_statement_docs(docs, write_statement_xsd(spark, out_dir)).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    failed_statements(parsed).write.parquet(failed_path)
    return StatementLoad(statement_rows(parsed), spark.read.parquet(failed_path), out_dir)


def statement_xml_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per txn child of the statement files that validate; failing files are reported."""
    docs = read_table(spark, data_dir, "statement_xml")
    return load_statements(spark, docs, new_work_dir(spark, "statements")).rows


def statement_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction count and total per account over all statement files that validate."""
    rows = statement_xml_load(spark, data_dir)
    return rows.groupBy(F.col("_id").alias("acct_key")).agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum(F.regexp_replace("txn", r"\s", "").try_cast("long")).alias("total_cents"))


def statement_file_report(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    """What became of each statement file under ``files``, with its totals.

    Files lie in folders ``doc_id=.../file_name=...``, one file each. Returns doc_id,
    file_name, status, and for valid files the accounts, transactions and their sum. Files
    that are not valid are listed with their status in ``<out_dir>/quarantine``.
    """
    docs = spark.read.text(files, wholetext=True).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("file_name").cast("string").alias("file_name"), "value")
    parse_statement_docs(docs, write_statement_xsd(spark, out_dir), "value", keep=("doc_id",)).write.parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    failed_statements(parsed).write.parquet(f"{out_dir}/quarantine")
    valid = F.col("status") == "VALID"
    txns = F.flatten(F.transform(F.coalesce("accts", F.array()), lambda a: F.coalesce(a["txn"], F.array().cast("array<string>"))))
    total = F.aggregate(txns, F.lit(0).cast("long"), lambda s, t: s + F.regexp_replace(t, r"\s", "").cast("long"))
    return parsed.select("doc_id", "file_name", "status",
                         F.when(valid, F.size(F.coalesce("accts", F.array()))).cast("long").alias("n_acct"),
                         F.when(valid, F.size(txns)).cast("long").alias("n_txn"), F.when(valid, total).alias("total_cents"))
