"""Collocation mining against the SQL that states its result."""

import random

import duckdb
import pytest

from ledgerloom.llm import collocations


def expected(documents):
    """``documents`` is an Arrow table; DuckDB finds it by its name."""
    return duckdb.connect().execute(collocations.COLLOCATIONS_SQL).fetchall()


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(12)
    words = ["the", "OLD", "town", "hall", "élan", "river", "bank", "of", "a\x1fb", "x\x00"] + [f"w{i}" for i in range(60)]
    phrases = [rng.choices(words[:10], k=rng.randint(2, 6)) for _ in range(12)]
    text = lambda: "".join(w + rng.choice([" ", " ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n", "!?", "\x0b"])
                           for _ in range(rng.randint(1, 40)) for w in rng.choice([rng.choice(phrases), [rng.choice(words)]]))
    rows = [(i, text(), rng.choice(["en", "en", "en", "fr", None, "und"])) for i in range(400)]
    rows += [(1, None, "en"), (None, "", None), (None, ". , ;", "fr"), (5, "the old " * 6000, "en"), (6, "only once", "de"), *rows[:30]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)


@pytest.mark.parametrize("shard_bytes", [16 << 20, 12000])
def test_collocations_equal_counting_everything(docs, monkeypatch, shard_bytes):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    want = expected(docs.toArrow())
    got = [tuple(r) for r in collocations.collocations(docs).collect()]
    assert sorted(got) == sorted(want) and len(want) > 60 and {r[0] for r in want} == {"en", "fr", "und"}


def test_empty_tables_and_clashing_columns(spark, docs):
    assert collocations.collocations(docs.limit(0)).count() == 0
    rows = spark.createDataFrame([("the old " * 40, "en", 7, "x", 1)], "text string, lang string, n long, phrase string, shard int")
    assert [tuple(r)[:4] + (r.n,) for r in collocations.collocations(rows).collect()] == [("en", 1, "the old the old", 39, 80), ("en", 2, "old the old the", 38, 80)]
