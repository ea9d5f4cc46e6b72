"""Near-duplicate vectors against comparing all pairs."""

import numpy as np
import pytest

from ledgerloom.llm import embedding_dedup


def expected(rows, similarity):
    usable = {i: np.array(v, np.float64) for i, v in rows if v and len(v) == 24 and None not in v and np.isfinite(v).all() and np.any(v)}
    ids = sorted(usable)
    unit = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids]).reshape(len(ids), -1)
    linked = unit @ unit.T >= similarity
    low, before = np.arange(len(ids)), None
    while before is None or (low != before).any():
        before, low = low, np.array([low[x].min() for x in linked])
    links = {i: (int(x.sum()) - 1, ids[c]) for i, x, c in zip(ids, linked, low)}
    return {i: links.get(i, (0, i)) for i, _ in rows}


@pytest.mark.parametrize("cell", [2048, 16])
def test_links_equal_comparing_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(embedding_dedup, "CELL", cell)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((150, 24))
    vectors = [*centres] + [centres[0] + rng.standard_normal(24) * .12 for _ in range(90)]  # one large group of near copies
    vectors += [centres[k % 20] + rng.standard_normal(24) * rng.choice([.02, .15, .3]) for k in range(120)] + [centres[5]] * 40 + [centres[6] * 3]
    rows = [(int(i), [float(np.float32(x)) for x in v]) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    odd = [None, [], [0.0] * 24, [-0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] * 24, [None] + [1.0] * 23, [1.0, 2.0]]
    rows += [(1000 + n, v) for n, v in enumerate(odd)]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, links int, id string").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    want = expected(rows, .95)
    assert sum(n for n, _ in want.values()) > 2000
    assert all(got[i][0] <= want[i][0] for i in want) and got.keys() == want.keys()
    assert sum(n for n, _ in got.values()) >= .98 * sum(n for n, _ in want.values())
    assert np.mean([got[i][1] == want[i][1] for i in want]) > .98


def test_empty_tables_and_tables_without_usable_vectors(spark):
    df = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<double>")
    assert sorted(tuple(r) for r in embedding_dedup.near_duplicate_vectors(df).collect()) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert embedding_dedup.near_duplicate_vectors(df.limit(0)).count() == 0
    same = spark.createDataFrame([(4, [2.0]), (3, [2.0]), (9, [-1.0])], "vec_id long, embedding array<double>")
    assert sorted(tuple(r) for r in embedding_dedup.near_duplicate_vectors(same).collect()) == [(3, 1, 3, True), (4, 1, 3, False), (9, 0, 9, True)]
