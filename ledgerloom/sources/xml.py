"""XML sources: XSD-validated row-tag reads of files, and statement documents held in a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.session import hadoop_fs

# XSD of a statement document: accounts with an optional id and any number of integer txn
# children. What else stands beside the accounts is not checked.
STATEMENT_XSD = """<?xml version="1.0" encoding="UTF-8"?>
<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema">
  <xs:element name="acct">
    <xs:complexType>
      <xs:sequence>
        <xs:element name="txn" type="xs:integer" minOccurs="0" maxOccurs="unbounded"/>
      </xs:sequence>
      <xs:attribute name="id" type="xs:string"/>
    </xs:complexType>
  </xs:element>
  <xs:element name="statements">
    <xs:complexType mixed="true">
      <xs:sequence><xs:any processContents="lax" minOccurs="0" maxOccurs="unbounded"/></xs:sequence>
      <xs:anyAttribute processContents="skip"/>
    </xs:complexType>
  </xs:element>
</xs:schema>
"""


def explode_child(df: DataFrame, col: str) -> DataFrame:
    """One row per element of a repeated child, under the same column name.

    A child seen only once per row may be inferred as a scalar; it is
    wrapped into a one-element array first. Rows with no element are dropped.
    """
    c = F.col(f"`{col}`")
    if not isinstance(df.schema[col].dataType, T.ArrayType):
        c = F.when(c.isNotNull(), F.array(c))
    return df.withColumn(col, F.explode(c))


def read_validated_xml(spark: SparkSession, path: str, row_tag: str, xsd_path: str,
                       explode_col: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Read XML files, one row per ``row_tag`` element, each checked against an XSD.

    The read fails on the first row that does not validate. Namespace
    prefixes are dropped, attributes kept (prefixed ``_``), values kept as
    text unless ``schema`` says otherwise. ``explode_col`` flattens one
    repeated child.
    """
    reader = (spark.read.format("xml").option("rowTag", row_tag)
              .option("rowValidationXSDPath", xsd_path).option("ignoreNamespace", "true")
              .option("mode", "FAILFAST"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "false")
    df = reader.load(path)
    return explode_child(df, explode_col) if explode_col else df


# Shape of one account of a statement document.
ACCOUNT = "_id string, txn array<string>, _unread string"

_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_TAG_REST = rf"""(?:[^>"']++|{_QUOTED})*+"""
_PIECE = rf"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|<{_TAG_REST}>|[^<]++"
_NAME = r"""[^\s=:"'<>/]+"""
_ATTRIBUTE = rf"\s+xmlns(?::{_NAME})?\s*=\s*{_QUOTED}|(\s+)(?:{_NAME}:)?({_NAME}\s*=\s*{_QUOTED})"


def plain_xml(xml: Column) -> Column:
    """The same document without comments, instructions, namespace declarations and prefixes.

    Character data sections become escaped text, so every ``<`` left starts a tag.
    """
    def piece(p: Column) -> Column:
        text = p.substr(F.lit(10), F.length(p) - 12)
        for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
            text = F.replace(text, F.lit(char), F.lit(entity))
        tag = F.regexp_replace(F.regexp_replace(p, rf"^(</?){_NAME}:", "$1"), _ATTRIBUTE, "$1$2")
        return (F.when(~p.startswith("<"), p).when(p.startswith("<![CDATA["), text)
                .when(p.startswith("<!") | p.startswith("<?"), "").otherwise(tag))

    return F.array_join(F.transform(F.regexp_extract_all(xml, F.lit(_PIECE), F.lit(0)), piece), "")


def elements(xml: Column, tag: str) -> Column:
    """Every ``tag`` element of a document from ``plain_xml``, at any depth, as an array of texts.

    An element inside another one of the same tag leaves a text that is not well-formed.
    """
    return F.regexp_extract_all(xml, F.lit(rf"(?s)<{tag}(?=[\s/>]){_TAG_REST}(?:(?<=/)>|>.*?</{tag}\s*>)"), F.lit(0))


def write_statement_xsd(spark: SparkSession, folder: str) -> str:
    """Write the statement schema to ``folder``, shared by all executors; returns its path."""
    path = f"{folder}/statement.xsd"
    fs, target = hadoop_fs(spark, path)
    out = fs.create(target)
    out.write(bytearray(STATEMENT_XSD.encode()))
    out.close()
    return path


def parse_statement_docs(docs: DataFrame, xsd_path: str, xml_col: str = "xml", file_col: str = "file_name",
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each statement document (one file per row) and check its accounts against the XSD.

    An account is an acct element at any depth, whatever the root. Returns the ``keep``
    columns, file_name, ``status`` and ``accts``, texts as written. Status is MALFORMED for
    text that is not well-formed XML (or null), INVALID if an acct element breaks the
    schema, else VALID. Namespaces and comments are ignored.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unread", "ignoreSurroundingSpaces": "false"}
    account = lambda a: F.from_xml(a, ACCOUNT, options | {"rowValidationXSDPath": xsd_path})
    parsed = docs.select(*keep, F.col(file_col).alias("file_name"),
                         (F.col(xml_col).isNull() | F.from_xml(xml_col, "_unread string", options)["_unread"].isNotNull()).alias("_malformed"),
                         F.transform(elements(plain_xml(F.col(xml_col)), "acct"), account).alias("accts"))
    status = (F.when(F.col("_malformed"), "MALFORMED")
              .when(F.exists("accts", lambda a: a["_unread"].isNotNull()), "INVALID").otherwise("VALID"))
    return parsed.select(*keep, "file_name", status.alias("status"), "accts")


def statement_rows(parsed: DataFrame) -> DataFrame:
    """One row per txn child of the valid documents: file_name, _id, txn."""
    accts = parsed.where("status = 'VALID'").select("file_name", F.explode("accts").alias("a"))
    return accts.select("file_name", F.col("a._id").alias("_id"), F.explode("a.txn").alias("txn"))


def failed_statements(parsed: DataFrame) -> DataFrame:
    """The files that fail validation, with their status, to be reported."""
    return parsed.where("status <> 'VALID'").drop("accts")
