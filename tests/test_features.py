"""Feature transforms and added model jobs against NumPy and brute-force counts."""

import os

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import StopWordsRemover

from conftest import duck
from logvane.plans import features


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_embedding_transforms_match_numpy(spark, small):
    out = features.embedding_transformed(spark, small)
    cols = ["features", "l1_normalized", "max_normalized", "min_max_scaled", "max_abs_scaled", "dct", "pca", "poly",
            "sliced", "standard_scaled"]
    rows = out.select(*[vector_to_array(c).alias(c) for c in cols]).collect()
    x = np.array([r["features"] for r in rows])
    get = {c: np.array([r[c] for r in rows]) for c in cols}
    assert np.allclose(np.abs(get["l1_normalized"]).sum(1), 1.0)
    assert np.allclose(np.abs(get["max_normalized"]).max(1), 1.0)
    lo, hi = x.min(0), x.max(0)
    expected = np.where(hi > lo, (x - lo) / np.where(hi > lo, hi - lo, 1), 0.5)
    assert np.allclose(get["min_max_scaled"], expected)
    assert np.allclose(get["max_abs_scaled"], x / np.abs(x).max(0))
    assert np.allclose(get["standard_scaled"], x / x.std(0, ddof=1))
    assert np.allclose(np.linalg.norm(get["dct"], axis=1), np.linalg.norm(x, axis=1))
    assert get["pca"].shape[1] == 3 and get["poly"].shape[1] == 9
    assert np.allclose(get["sliced"], x[:, :2])
    centred = x - x.mean(0)
    top = np.linalg.svd(centred, full_matrices=False)[2][:3]
    # principal directions agree up to sign: |cos| of each projected column with NumPy's is 1
    for i in range(3):
        a, b = get["pca"][:, i] - get["pca"][:, i].mean(), centred @ top[i]
        assert abs(np.dot(a, b)) / (np.linalg.norm(a) * np.linalg.norm(b)) == pytest.approx(1.0, abs=1e-6)
    summary = {r["transform"]: r for r in features.embedding_transforms(spark, small).collect()}
    assert summary["pca"]["dim"] == 3 and summary["l1_normalized"]["rows"] == len(rows)


def test_content_word_count_drops_stop_words(spark, small):
    got = {r["word"]: r["count"] for r in features.content_word_count(spark, small).collect()}
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    lines = [r[0] for r in duck(small).execute("SELECT line FROM text_files").fetchall()]
    expected = {}
    for line in lines:
        for w in line.lower().split():
            if w not in stop:
                expected[w] = expected.get(w, 0) + 1
    assert got == expected
