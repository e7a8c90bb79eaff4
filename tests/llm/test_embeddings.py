"""Whitening, hard negatives and neighbour voting against brute force, on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditkit.llm import negatives, neighbours, whitening
from auditkit.llm.labelled import draw_labelled
from auditkit.llm.vectors import fixed_point

SCHEMA = "id long, label int, embedding array<float>, vector string"


def embeddings(spark, rows, **fixed):
    """Rows with a column whose name clashes with that of the whole-number vectors."""
    return spark.createDataFrame(rows, SCHEMA).withColumn("vector", fixed_point(F.col("embedding"), **fixed))


def random_rows(seed, n, d=6, labels=3):
    rng = np.random.default_rng(seed)
    return [(i, int(rng.integers(labels)), [float(v) for v in rng.normal(size=d)], "clash") for i in range(n)]


ODD = [(None, 1, [0.1] * 6, None), (900, None, [0.2] * 6, None), (901, 1, None, None), (902, 1, [], None), (903, 2, [None] * 6, None),
       (904, 1, [float("nan")] * 6, None), (905, 0, [float("inf")] * 6, None), (906, 0, [1.0, 2.0], None), (7, 1, [0.5] * 6, None), (7, 1, [0.5] * 6, None)]


def test_fixed_point(spark):
    rows = spark.createDataFrame([([0.5, -0.3, 1e30],), ([None, 1.0, 2.0],), ([float("nan")],), ([],), (None,)], "v array<float>")
    found = [r[0] for r in rows.select(fixed_point(F.col("v"), scale=10, offset=3, bits=20)).collect()]
    assert found == [[8, -1, (1 << 20) + 3], None, None, None, None]


@pytest.mark.parametrize("values", [np.linspace(1, 3, 9), [5, 5 * (1 + 1e-9), 5 * (1 + 2e-9), 1, 1 + 1e-12, 0.3], [1] * 5,
                                    [1e12, 1e12 + 1, 3, 2, 1], [1, 1 + 1e-5, 1 + 2e-5, 1 + 1e-10], [2, 1, 0, 0, 0], [0, 0]])
def test_eigenvectors_of_close_eigenvalues(values):
    rng, n = np.random.default_rng(0), len(values)
    turn = np.linalg.qr(rng.normal(size=(n, n)))[0]
    a = (turn * values) @ turn.T
    a, size = (a + a.T) / 2, max(np.max(values), 1)
    found, x = whitening.eigenvectors(a)
    assert np.abs(found - np.linalg.eigvalsh(a)[::-1]).max() < 1e-12 * size and (np.diff(found) <= 0).all()
    assert np.abs(x.T @ x - np.eye(n)).max() < 1e-13 and np.abs(a @ x - x * found).max() < 1e-12 * size


def test_whitening(spark):
    rows = embeddings(spark, random_rows(1, 200) + ODD, scale=1024, offset=100_000)
    model = whitening.fit(rows, components=4)
    found = [r for r in whitening.whiten(rows, model).collect() if r.whitened]
    x = np.array([r.vector for r in found])
    assert len(x) == model.n == 204 and (model.sums == x.sum(0)).all()  # ids and labels don't matter here
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ turn[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r.whitened["values"] for r in found])
    assert np.abs(got * np.sign((got * expected).sum(0)) - expected).max() < 1e-9 and model.identity_error < 1e-12
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert [r.whitened.deviation for r in found] == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()


def test_whitening_without_variance(spark):
    for rows in ([], [(1, 1, [0.5, 0.5], None)] * 3, [(1, 1, None, None)]):
        vectors = embeddings(spark, rows, scale=1024)
        model = whitening.fit(vectors, components=4)
        assert model.directions.shape[1] == 0
        assert [len(r.whitened["values"]) for r in whitening.whiten(vectors, model).collect() if r.whitened] == [0] * model.n


def brute_force(rows, anchors, positives, negatives_, percent):
    found = set()
    for a, label, x in anchors:
        scored = sorted((-int(np.dot(x, y)), i, m) for i, m, y in rows if i != a)
        for p, i in [(-s, i) for s, i, m in scored if m == label][:positives]:
            fits = [(-s, j) for s, j, m in scored if m != label and percent[0] * p <= -100 * s <= percent[1] * p][:negatives_]
            found |= {(a, i, rank, j, p, s) for rank, (s, j) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("block", [2048, 4])
def test_hard_negatives(spark, block):
    """Ties, near copies and repeated rows; few and many blocks of anchors."""
    rows = random_rows(2, 150)
    rows += [(200 + i, i % 3, [v + 0.01 * (i % 2) for v in rows[0][2]], None) for i in range(12)]
    table = embeddings(spark, rows + [r for r in ODD if r[0] != 7], scale=16)
    found = negatives.mine(table, table.where("id % 10 = 0"), positives=3, negatives=4, percent=(70, 100), block_anchors=block)
    whole = [(i, label, np.floor(16 * np.float32(x).astype(float)).astype(int)) for i, label, x, _ in rows]
    assert {tuple(r) for r in found.collect()} == brute_force(whole, [r for r in whole if r[0] % 10 == 0], 3, 4, (70, 100))
    assert found.count() > 100


def test_hard_negatives_of_large_numbers_and_of_none(spark):
    rows = [(i, i % 2, [3e5 + i, 2e5 - i, float(i)], None) for i in range(12)]
    table = embeddings(spark, rows, scale=256, bits=28)
    whole = [(i, label, np.floor(256 * np.float32(x).astype(float)).astype(np.int64)) for i, label, x, _ in rows]
    assert {tuple(r) for r in negatives.mine(table, table).collect()} == brute_force(whole, whole, 5, 5, (80, 100))
    assert negatives.mine(table.limit(0), table.limit(0)).count() == 0
    assert negatives.mine(table, table.where("id < 0")).count() == 0


def test_spanning_tree_is_shortest():
    x = np.random.default_rng(3).integers(-9, 9, (40, 3))
    tree = negatives.spanning_tree(np.arange(40), np.zeros(40), x)
    assert all(p < k for k, p in enumerate(tree.parents) if k)
    apart = np.linalg.norm(x[:, None] - x[None], axis=2)
    joined, total = {0}, 0.0
    while len(joined) < 40:
        length, new = min((apart[i, j], j) for i in joined for j in set(range(40)) - joined)
        joined, total = joined | {new}, total + length
    assert np.isclose(tree.edges[1:].sum(), total)


def test_neighbours_vote_on_unseen_texts(spark):
    """Labelled texts with and without junk symbols, a labelled id that repeats, and odd texts."""
    rng = np.random.default_rng(4)
    words = ["marlena", "kolet", "risola", "tuvid", "baleno"]
    text = lambda i: " ".join(w + ("$$$" if i % 3 == 0 else "") for w in rng.choice(words, 30))
    docs = spark.createDataFrame([(i, text(i), "clash") for i in range(300)], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)] + [(5, 1), (6, None), (7, 9), (None, 1)], "doc_id long, quality int")
    drawn = draw_labelled(docs, labels, "quality", max_rows=10_000)
    assert drawn.count() == 200 and 20 < draw_labelled(docs, labels, "quality", max_rows=60).count() < 110
    model = neighbours.train(drawn)
    found = {r.doc_id: r.quality for r in neighbours.score(docs, model).collect()}
    assert max(s for i, s in found.items() if i % 3 == 0) < 0.3 < 0.7 < min(s for i, s in found.items() if i % 3)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, text(1) * 5000), (4, "漢字 🙂")], "doc_id long, text string")
    scores = [r.quality for r in neighbours.score(odd, model).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]
    assert neighbours.train(drawn.limit(0)) is None and neighbours.score(odd, None).where("quality = 1").count() == 5
    assert neighbours.score(odd.limit(0), model).count() == 0
