"""File sources and sinks: round trips through fresh folders."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from collected import rows
from ledgerloom.session import hadoop_fs
from ledgerloom.sinks.partitions import replace_partitions, touched_partitions
from ledgerloom.sources.files import read_avro, read_csv, read_lines, read_records, record_delimiter
from ledgerloom.sources.xml import (STATEMENT_XSD, explode_child, parse_statement_docs, read_validated_xml, statement_rows,
                                    write_statement_xsd)


def _write_bytes(spark, path, data: bytes):
    fs, p = hadoop_fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(data))
    out.close()


def test_line_and_delimiter_splits(spark, scratch):
    _write_bytes(spark, f"{scratch}/f.txt", b"a\r\nb\rc\nd~e")
    assert [r.value for r in read_lines(spark, scratch).collect()] == ["a", "b", "c", "d~e"]
    assert [r.value for r in read_records(spark, scratch, "\\n").collect()] == ["a\r", "b\rc", "d~e"]
    assert [r.value for r in read_records(spark, scratch, "~").collect()] == ["a\r\nb\rc\nd", "e"]
    assert read_lines(spark, scratch).first()["source_file"] == "f.txt"
    assert record_delimiter("\\r\\n") == "\r\n" and record_delimiter("") is None


def test_avro_round_trip_with_and_without_suffix(spark, scratch):
    df = spark.createDataFrame([(1, " a ", dt.datetime(2026, 1, 5, 1, 2, 3, 456789)), (2, None, None)],
                               "id bigint, s string, t timestamp")
    from ledgerloom.sources.files import avro_format
    df.repartition(2).write.format(avro_format(spark)).save(scratch)
    fs, root = hadoop_fs(spark, scratch)
    first = sorted((s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith("part-")),
                   key=lambda p: p.getName())[0]
    fs.rename(first, spark._jvm.org.apache.hadoop.fs.Path(first.getParent(), "no_suffix"))
    assert rows(read_avro(spark, scratch)) == rows(df)


def test_csv_inference(spark, scratch):
    spark.createDataFrame([("x", "20260112", 3, None)], "a string, d string, n int, e string") \
        .write.csv(scratch, header=True, sep="|")
    out = read_csv(spark, scratch, "|")
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "int", "int", "string"]
    assert out.first()["e"] is None


def test_partition_replace_keeps_untouched(spark, scratch):
    base = spark.createDataFrame([("a", 1, "x"), ("b", None, "y"), ("n", 5, None)], "k string, v bigint, p string")
    base.write.partitionBy("p").parquet(scratch)
    load = spark.createDataFrame([("c", 3, "x")], "k string, v bigint, p string")
    replace_partitions(spark, load, scratch, ["p"])
    replace_partitions(spark, load, scratch, ["p"])
    assert rows(spark.read.parquet(scratch).select("k", "v", "p")) == sorted(
        [("c", 3, "x"), ("b", None, "y"), ("n", 5, None)], key=repr)
    replace_partitions(spark, load.limit(0), scratch, ["p"])
    assert len(spark.read.parquet(scratch).collect()) == 3
    nulls = spark.createDataFrame([("m", 9, None)], "k string, v bigint, p string")
    replace_partitions(spark, nulls, scratch, ["p"])
    assert rows(spark.read.parquet(scratch).where("p is null").select("k")) == [("m",)]


def test_touched_partition_paths(spark):
    b = spark.createDataFrame([(1, "ATM"), (1, "ATM"), (2, None)], "a int, b string")
    assert rows(touched_partitions(b, ["a", "b"])) == [("a=1/b=ATM/",), ("a=2/b=__HIVE_DEFAULT_PARTITION__/",)]


def test_validated_xml_read(spark, scratch):
    _write_bytes(spark, f"{scratch}/s.xsd", STATEMENT_XSD.encode())
    _write_bytes(spark, f"{scratch}/ok/a.xml",
                 b"<statements><acct id='1'><txn>1</txn><txn>2</txn></acct><acct id='2'></acct></statements>")
    got = read_validated_xml(spark, f"{scratch}/ok", "acct", f"{scratch}/s.xsd", explode_col="txn")
    assert rows(got.select("_id", "txn")) == [("1", "1"), ("1", "2")]
    _write_bytes(spark, f"{scratch}/one/a.xml", b"<statements><acct id='1'><txn>1</txn></acct></statements>")
    got = read_validated_xml(spark, f"{scratch}/one", "acct", f"{scratch}/s.xsd", explode_col="txn")
    assert rows(got.select("_id", "txn")) == [("1", "1")]
    _write_bytes(spark, f"{scratch}/bad/a.xml", b"<statements><acct id='1'><txn>z</txn></acct></statements>")
    with pytest.raises(Exception):
        read_validated_xml(spark, f"{scratch}/bad", "acct", f"{scratch}/s.xsd", explode_col="txn").collect()


def test_statement_documents(spark, scratch):
    docs = spark.createDataFrame([
        ("f1", "<statements xmlns:s='u'><s:acct id='1'><s:txn>1</s:txn><s:txn>-2</s:txn></s:acct><acct id='2'/></statements>"),
        ("f2", "<statements><acct id='3'><txn>z</txn><txn>4</txn></acct></statements>"),
        ("f3", "<statements><acct id='1'><txn>5</txn></acct></statements>")], "file_name string, xml string")
    parsed = parse_statement_docs(docs, write_statement_xsd(spark, scratch))
    assert rows(statement_rows(parsed)) == [("f1", "1", "-2"), ("f1", "1", "1"), ("f3", "1", "5")]
    assert rows(parsed.where("status <> 'VALID'").select("file_name", "status")) == [("f2", "INVALID")]


def test_explode_wraps_scalar(spark):
    df = spark.createDataFrame([("1", "5"), ("2", None)], "id string, txn string")
    assert rows(explode_child(df, "txn")) == [("1", "5")]


def test_statements_are_checked_against_their_schema(spark, scratch):
    acct = "<statements><acct id='1'>{}</acct></statements>"
    docs = {"good": acct.format("<txn> 5 </txn><txn>-6</txn>"), "child": acct.format("<txn>5</txn><fee>3</fee>"),
            "attribute": "<statements><acct id='1' foo='2'><txn>5</txn></acct></statements>", "word": acct.format("<txn>z</txn>"),
            "inner": acct.format("<txn a='1'>5</txn>"), "loose": acct.format("hello<txn>5</txn>"),
            "cut": acct.format("<txn>5</txn>")[:40], "text": "plain text", "empty": "", "none": None,
            "prefix": "<s:statements xmlns:s='u'><s:acct id='2'><s:txn>5</s:txn></s:acct></s:statements>"}
    parsed = parse_statement_docs(spark.createDataFrame(list(docs.items()), "file_name string, xml string"),
                                  write_statement_xsd(spark, scratch))
    status = {r.file_name: r.status for r in parsed.collect()}
    assert {f for f, s in status.items() if s == "VALID"} == {"good", "prefix"}
    assert {f for f, s in status.items() if s == "MALFORMED"} == {"cut", "text", "empty", "none"}
    assert sorted(tuple(r) for r in statement_rows(parsed).collect()) == [
        ("good", "1", " 5 "), ("good", "1", "-6"), ("prefix", "2", "5")]


@pytest.mark.parametrize("xml, status, expected", [
    ("<a><b><acct id='1'><txn>5</txn></acct></b><acct id='2'><txn>6</txn></acct></a>", "VALID", [("1", "5"), ("2", "6")]),
    ("<acct id='3'><txn>7</txn></acct>", "VALID", [("3", "7")]),
    ("<statements xmlns=\"urn:x\"><acct id='1'><txn>5</txn></acct></statements>", "VALID", [("1", "5")]),
    ("<s:st xmlns:s='u'><s:acct xmlns:q='v' s:id='2'><q:txn>5</q:txn></s:acct></s:st>", "VALID", [("2", "5")]),
    ("<r><t><![CDATA[<acct><txn>z</txn></acct>]]></t><!-- <acct x='1'/> --><acct id='a>b'><txn><![CDATA[12]]></txn></acct></r>",
     "VALID", [("a>b", "12")]),
    ("<r><accts><txn>q</txn></accts></r>", "VALID", []),
    ("<r><acct id='1'><acct id='2'/></acct></r>", "INVALID", []),
    ("<r><b><acct id='1' note='2'/></b></r>", "INVALID", []),
    ("<r><acct id='1'>" + "<txn>1</txn>" * 20000 + "</acct></r>", "VALID", [("1", "1")] * 20000)])
def test_accounts_are_found_wherever_they_stand(spark, scratch, xml, status, expected):
    parsed = parse_statement_docs(spark.createDataFrame([("f", xml)], "file_name string, xml string"), write_statement_xsd(spark, scratch))
    assert [r.status for r in parsed.collect()] == [status]
    assert [(r._id, r.txn) for r in statement_rows(parsed).collect()] == expected
