import numpy as np
import pytest

from meterflow.llm import whitening

SCHEMA = "vec_id long, x array<long>, component string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [int(x) for x in v], "x") for i, v in enumerate(vectors)], SCHEMA)


def _check(rows, vectors):
    """Compare with numpy's eigenvectors of the exact covariance of the distinct vectors."""
    distinct = np.unique(np.array([v for v in vectors if v is not None]), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    signs = {}
    for row in rows:
        x, k = np.array(vectors[row["vec_id"]]), row["component"] - 1
        assert row["n"] == n
        assert row["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums, strict=True))
        wanted = (x - sums / n) @ axes[:, k] / np.sqrt(values[k])
        if abs(wanted) > 1e-6:
            signs.setdefault(k, np.sign(wanted * row["whitened"]))
        assert row["whitened"] * signs.get(k, 1) == pytest.approx(wanted, abs=1e-8)
        assert row["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-8)
        assert row["identity_error"] < 1e-8


@pytest.mark.parametrize("spread", [1, 1e-2, 1e-5])
def test_components_equal_the_eigenvectors(spark, spread):
    rng = np.random.default_rng(5)
    scales = 20_000 * np.array([1, 0.7, 0.5, 0.3, *(spread * np.ones(4))])
    vectors = list(np.floor(rng.normal(size=(300, 8)) * scales @ np.linalg.qr(rng.normal(size=(8, 8)))[0] + 50))
    vectors += [None, vectors[0], vectors[0], vectors[7]]
    rows = whitening.whiten(_table(spark, vectors).repartition(5)).collect()
    assert len(rows) == 4 * (len(vectors) - 1)
    _check(rows, vectors)


def test_dependent_dimensions_and_equal_vectors(spark):
    line = [[i, 2 * i, 0, -i] for i in range(9)]
    rows = whitening.whiten(_table(spark, line)).collect()
    assert {r["component"] for r in rows} == {1} and len(rows) == 9
    _check(rows, line)
    assert whitening.whiten(_table(spark, [[3, 4]] * 5)).isEmpty()
    assert whitening.whiten(_table(spark, [None, None])).isEmpty()
    assert whitening.whiten(_table(spark, [[3, 4]]).where("false")).isEmpty()


def test_deviations_beyond_long_are_null(spark):
    rows = whitening.whiten(_table(spark, [[0, 1], [4_000_000_000, 5], [7, 9]])).collect()
    assert {(r["vec_id"], r["deviation"]) for r in rows if r["vec_id"] != 1} != set()
    assert {r["deviation"] for r in rows if r["vec_id"] == 1} == {None}


def test_unusable_embeddings_take_no_part(spark):
    rows = [(1, [0.5, float("nan")]), (2, [0.5, None]), (3, None), (4, [float("inf"), 1.0]), (5, [-0.001, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    x = {r["vec_id"]: r["x"] for r in table.select("vec_id", whitening.whole_numbers(table.embedding).alias("x")).collect()}
    assert x == {1: None, 2: None, 3: None, 4: None, 5: [-1, 128]}
