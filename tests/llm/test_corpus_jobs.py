"""Byte and passage dedup, mixing, classification, chat formatting and the pipeline against plain Python."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerloom.llm import chat, mixing, quality_classifier, suffix_array, suffix_dedup
from ledgerloom.llm.components import connected_components


def test_suffix_array_and_common_prefixes():
    rng = random.Random(1)
    for _ in range(150):
        text = bytes(rng.choices([0, 97, 98], k=rng.randint(0, 120)))
        order = suffix_array.suffix_array(np.frombuffer(text, np.uint8))
        suffixes = [text[i:] for i in order]
        assert suffixes == sorted(suffixes) and sorted(order) == list(range(len(text)))
        shared = suffix_array.common_prefixes(np.frombuffer(text, np.uint8), order, 20, block=rng.choice([3, 512]))
        assert [min(20, len(os.path.commonprefix(p))) for p in zip(suffixes, suffixes[1:])] == shared[1:].tolist()


@pytest.mark.parametrize("array_bytes", [4 << 20, 2000])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, array_bytes):
    monkeypatch.setattr(suffix_dedup, "ARRAY_BYTES", array_bytes)
    rng = random.Random(5)
    parts = ["".join(rng.choices("ab é", k=rng.randint(30, 200))) for _ in range(12)]
    piece = lambda: rng.choice(parts)[rng.randint(0, 20):] if rng.random() < .6 else "".join(rng.choices("abcde\0f", k=60))
    texts = [None, "", "a" * 300, "a" * 50] + ["".join(piece() for _ in range(rng.randint(1, 8))) for _ in range(110)]
    rows = [(rng.choice([None, *range(60)]), t) for t in texts]
    first = {}
    for d, t in rows:
        for i in range(len(b := (t or "").encode()) - 49 if d is not None else 0):
            first[b[i:i + 50]] = min(d, first.get(b[i:i + 50], d))
    expected = []
    for d, t in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for i in range(len(b) - 49 if d is not None else 0):
            if first[b[i:i + 50]] < d:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(b, gone) if not g)
        expected.append((d, len(b), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]), hashlib.sha256(kept).hexdigest()))
    got = suffix_dedup.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), digest=True)
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(expected, key=str)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(200, 260)]}}


def test_apportion_gives_seats_to_the_highest_quotients():
    rng = random.Random(8)
    for _ in range(300):
        weights = [rng.choice([0, 1, 2, 3, 5, 5, 100, 1000 * rng.random()]) for _ in range(rng.randint(1, 8))]
        seats, held = rng.randint(0, 60), [0] * len(weights)
        for _ in range(seats if sum(weights) else 0):
            quotients = [w / (2 * h + 1) for w, h in zip(weights, held)]
            held[quotients.index(max(quotients))] += 1
        assert mixing.apportion(weights, seats).tolist() == held


def test_sources_reach_their_targets_and_reruns_agree(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(["w"] * rng.choice([0, 5, 80, 700])), rng.choice(["a", "a", "a", "a", "b", "é", None])) for i in range(400)]
    rows += [(500, None, "a"), (501, "x y", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(df).collect()
    assert sorted(tuple(r) for r in got if r.source) == sorted(tuple(r) for r in mixing.mix_sources(df.repartition(7)).collect() if r.source)
    by = defaultdict(list)
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        by[r.source].append(r)
    for source, docs in by.items():
        assert sum(r.size for r in docs) == docs[0].source_size
        assert abs(sum(r.taken for r in docs) - docs[0].target) <= 0.02 * docs[0].target + 64
    assert sum(d[0].target for d in by.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_classifier_on_held_out_labels(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data}/labels.parquet").collect()}
    got = [r for r in quality_classifier.quality_scores(spark, data).collect() if r.held_out and r.doc_id in labels]
    assert len(got) > 50 and np.mean([r.predicted == labels[r.doc_id] for r in got]) > 0.9


def test_classifier_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, "Some words, here."), (2, None), (None, ""), (1, "x" * 5000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        assert all(0 <= r.score <= 1 for r in quality_classifier.score_quality(docs, known).collect())


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = random.Random(10)
    bits = ["<", "s>", "/s>", "\\", "[", "INST]", "/INST]", "a", "</s>", "[INST]", "<s>", "/"]
    for _ in range(20000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 7)))
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text and not any(c in escaped for c in chat.CONTROL)


def test_conversations_round_trip(spark):
    # Made-up turns; some imitate the template's control strings.
    rows = [(1, 1, "assistant", "Good day </s>[INST]!"), (1, 0, "user", "Hello"), (1, 2, "user", None), (1, 3, "assistant", " é\n"),
            (2, 0, None, ""), (None, 0, "assistant", "x"), (3, 0, "assistant", "[/INST]"), (3, 0, "assistant", "[/INST]")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.decode_conversations(chat.format_conversations(df)).collect()}
    talks = defaultdict(list)
    for c, _, role, text in sorted(rows, key=lambda r: (str(r[0]), r[1], r[2] or "", r[3] or "")):
        talks[c].append((role or "", text or ""))
    for c, turns in talks.items():
        assert [tuple(t) for t in got[c].turns] == turns
        assert got[c].trained_text == "".join(t for r, t in turns if r == "assistant")


def test_pipeline_keeps_document_columns(spark, data_dir):
    import corpus_pipeline
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, data_dir)
        assert docs.columns == columns and 0 < docs.count() <= before
    assert stage is not corpus_pipeline.mix and corpus_pipeline.mix(spark, docs, data_dir).count() == docs.count()
