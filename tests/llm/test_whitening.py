"""Whitening: updated spectra and whitened components against a direct eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from objtable.llm.whitening import Spectrum, usable_vectors, whiten

RNG = np.random.default_rng(5)
SPREAD = (RNG.normal(size=(400, 6)) * [1, 5, 20, 90, 300, 1000]).astype(np.int64) + 100_000
CASES = {"spread": SPREAD, "repeats": np.vstack([SPREAD[:50], np.repeat(SPREAD[:1], 200, axis=0)]), "flat": SPREAD * [1, 0, 1, 1, 0, 1], "equal axes": np.vstack([np.eye(6, dtype=np.int64), -np.eye(6, dtype=np.int64)] * 9),
         "one": SPREAD[:1], "all equal": np.repeat(SPREAD[:1], 9, axis=0)}


def scatter(x):
    off = x - x.mean(axis=0)
    return off.T @ off


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("parts", [1, 3])
def test_updates_like_a_direct_decomposition(name, parts):
    x, whole = CASES[name], Spectrum(6)
    for part in np.array_split(x, parts):
        own = Spectrum(6)
        for row in part:
            own.add(row)
        whole.join(own)
    found = whole.eigenvectors.T * whole.eigenvalues @ whole.eigenvectors
    assert np.abs(found - scatter(x)).max() <= 1e-10 * max(scatter(x).max(), 1)
    assert np.abs(whole.eigenvectors @ whole.eigenvectors.T - np.eye(len(whole.eigenvalues))).max(initial=0) < 1e-12
    assert whole.n == len(x) and (whole.sums == x.sum(axis=0)).all()


def frame(spark, x, partitions=3):
    return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, vector array<long>").withColumn("n", F.lit(0)).repartition(partitions)


def test_components_have_unit_variance(spark):
    found = whiten(spark, frame(spark, SPREAD, 40), 4).toPandas().sort_values(["vec_id", "component"])
    values, axes = np.linalg.eigh(scatter(SPREAD) / 400)
    want = (SPREAD - SPREAD.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = found["whitened"].to_numpy().reshape(-1, 4)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert found["identity_error"].max() < 1e-9
    assert np.abs(found["explained"].to_numpy()[:4] - values[::-1][:4] / values.sum()).max() < 1e-12
    assert found["deviation"].tolist()[::4] == ((400 * SPREAD - SPREAD.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 1.0]), (2, None), (3, []), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("-inf"), 1.0]), (7, [1.0, 2.0, 3.0])]
    stored = usable_vectors(spark.createDataFrame(rows, "vec_id long, vector array<float>"))
    assert sorted(str(r.vec_id) for r in stored.collect()) == ["1", "1", "7", "None"]
    found = whiten(spark, stored.withColumn("vector", F.transform("vector", lambda c: F.floor(c)))).collect()
    assert sorted((str(r.vec_id), r.component, r.n) for r in found) == [("1", 1, 3), ("1", 1, 3), ("1", 2, 3), ("1", 2, 3), ("None", 1, 3), ("None", 2, 3)]
    assert all((r.whitened is None) == (r.component == 2) for r in found)
    assert whiten(spark, frame(spark, SPREAD).limit(0)).collect() == []


def test_vectors_without_variance(spark):
    found = whiten(spark, frame(spark, CASES["all equal"])).collect()
    assert len(found) == 54 and {(r.whitened, r.explained, r.deviation, r.identity_error) for r in found} == {(None, None, 0, 0.0)}
