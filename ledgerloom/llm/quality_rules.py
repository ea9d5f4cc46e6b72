"""Line-first cleaning: judge each line, remove the failures, reject documents that lose too much.

A line fails as

- punctuation noise: its words carry symbols or repeated exclamation marks instead of
  sentence punctuation;
- navigation: its words are mostly separated by menu marks such as ``|``;
- boilerplate: stock phrases of web pages and licence notices make up a fifth of its words
  or more, so prose that mentions one stays.

A document is kept if the lines that stay hold enough of its characters and the text as
a whole is neither too short nor mostly repeated phrases. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import WORD_PATTERN, let, lines_of

SYMBOLS = "[#*$%&|<>]"
NOISE_MARKS = "[#*$%&<>]+|!!+|\\?\\?+"
MENU_MARKS = "[|»›•·]|(?<= )>(?= )"
#: Stock phrases of page furniture and licence notices, lower case.
BOILERPLATE = ["all rights reserved", "cookie policy", "accept cookies", "privacy policy", "terms of use",
               "terms of service", "enable javascript", "click here", "sign up for our newsletter",
               "skip to content", "licensed under the", "released under the"]
WINDOW = 8


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _stock_words(line: Column) -> Column:
    """How many words of the line belong to stock phrases."""
    phrases = F.regexp_extract_all(F.lower(line), F.lit("|".join(BOILERPLATE)), 0)
    return _count(F.array_join(phrases, " "), WORD_PATTERN)


def line_fails(line: Column) -> Column:
    """True for a line that is punctuation noise, navigation or boilerplate."""
    return let(F.greatest(_count(line, WORD_PATTERN), F.lit(1)), lambda words:
               (_count(line, NOISE_MARKS) * 3 >= words)
               | ((_count(line, MENU_MARKS) >= 2) & (_count(line, MENU_MARKS) * 4 >= words))
               | (F.lower(line).rlike("|".join(BOILERPLATE)) & (_stock_words(line) * 5 >= words)))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of 8 words that occurs twice or more in the text."""
    def covered(starts: Column) -> Column:  # starts ascend; neighbours may overlap
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda a, s: F.struct(
            (a["n"] + F.least(F.lit(WINDOW), s - a["last"])).alias("n"), s.alias("last")))["n"]

    def repeated(grams: Column) -> Column:
        pairs = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        again = let(pairs, lambda p: F.filter(p, lambda x, k: (
            (k > 0) & (F.get(p, k - 1)["g"] == x["g"])) | F.coalesce(F.get(p, k + 1)["g"] == x["g"], F.lit(False))))
        return covered(F.sort_array(F.transform(again, lambda x: x["i"])))

    grams = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[h[i + k] for k in range(WINDOW)])))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(let(grams, lambda g: F.when(
        F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(repeated(g))))


def text_measures(text: Column) -> Column:
    """Word, symbol and repetition counts of a text as one struct; a null text has none of each."""
    text = F.coalesce(text, F.lit(""))
    with_word = F.filter(lines_of(text), lambda x: x.rlike(WORD_PATTERN))
    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).cast("long").alias("n_symbols"),
        let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))


def apply_quality_rules(docs: DataFrame, min_words: int = 20, max_repeated: float = 0.3,
                        max_lost: float = 0.5) -> DataFrame:
    """Judge every document; all rows and columns stay.

    Adds ``clean_text`` (the lines that pass, whole), the measures of ``text_measures``,
    ``base_failed`` (too few words, or too many in repeated phrases) and ``kept``, which
    is false if the base check fails or removed lines hold more than ``max_lost`` of the
    characters. A null or empty text has no words and is not kept.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept"]
    clean = F.array_join(F.filter(lines_of(F.col("text")), lambda x: ~line_fails(x)), "\n")
    base = (F.col("_m.n_words") < min_words) | (100 * F.col("_m.n_repeat_words") > 100 * max_repeated * F.col("_m.n_words"))
    return (docs.select(*[c for c in docs.columns if c not in added],
                        text_measures(F.col("text")).alias("_m"), clean.alias("clean_text"))
            .withColumn("base_failed", base)
            .withColumn("kept", ~F.col("base_failed") & (
                F.char_length("clean_text") >= (1 - max_lost) * F.char_length(F.coalesce("text", F.lit("")))))
            .select("*", "_m.*").drop("_m"))


def quality_report(spark, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return apply_quality_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                            "n_repeat_words", "base_failed", "kept")
