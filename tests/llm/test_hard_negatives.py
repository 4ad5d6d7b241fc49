"""Hard negatives on made-up vectors, compared with sorting all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamworks.llm import hard_negatives
from streamworks.llm.scratch import Scratch

ROWS = "vec_id long, embedding array<float>, label int, slots string, anchor string, id string"


def _brute(rows, positives, negatives):
    """Every anchor's result by sorting all of its scores; anchors have ids divisible by 5."""
    good = [(i, v, y) for i, v, y in rows
            if y is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]

    def score(a, b):
        return sum(int(x) * int(y) for x, y in zip(a, b))

    expected = set()
    for i, v, y in good:
        if i % 5 == 0:
            scores = sorted((-score(v, w), j, z) for j, w, z in good if j != i)
            for p, j, _ in [s for s in scores if s[2] == y][:positives]:
                window = [s for s in scores if s[2] != y and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
                expected |= {(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(window, 1)}
    return expected


def _found(spark, rows, **options):
    table = spark.createDataFrame([(*r, "", "", "") for r in rows], ROWS).repartition(3)
    mined = hard_negatives.mine(hard_negatives.usable(table), F.col("id") % 5 == 0, Scratch(spark, "negatives"), **options)
    return [tuple(int(x) for x in r) for r in mined.collect()]


@pytest.mark.parametrize("width, spread", [(3, 3), (40, 30)])
def test_windows_equal_sorting_all_scores(spark, monkeypatch, width, spread):
    """Small values make many ties; one label holds most rows; small tiles make thresholds carry over."""
    monkeypatch.setattr(hard_negatives, "_ROWS", 16)
    rng = np.random.default_rng(width)
    vectors = rng.integers(-spread, spread + 1, (160, width)).astype(float).tolist()
    rows = [(i, v, int(rng.choice([1, 1, 1, 2, 3]))) for i, v in enumerate(vectors)]
    rows += [(500, vectors[0], 1), (501, vectors[0], 1), (502, [0.0] * width, 2), (505, [], 2), (506, vectors[3][:2], 3),
             (510, None, 1), (511, vectors[1], None), (515, [None] * width, 1), (516, [float("nan")] * width, 2),
             (517, [float("inf")] * width, 2), (520, vectors[5], 9)]
    found = _found(spark, rows, positives=4, negatives=6)
    assert len(found) == len(set(found))
    assert set(found) == _brute(rows, 4, 6)


def test_tables_without_anchors_or_rows(spark):
    assert _found(spark, [(1, [1.0], 1), (2, [1.0], 2)]) == []
    assert _found(spark, []) == []


def test_a_join_finds_every_pair_at_its_threshold():
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(300, 50)) * np.linspace(3, 0.01, 50)
    queries = rows[:20] + rng.normal(size=(20, 50)) * 0.1
    scores = queries @ rows.T
    least = np.quantile(scores, 0.98, axis=1)
    least[3], least[4] = np.inf, -np.inf
    query, row, score = hard_negatives.threshold_join(queries, hard_negatives.build_index(rows), least)
    assert set(zip(query, row)) == set(zip(*np.nonzero(scores >= least[:, None])))
    assert np.allclose(score, scores[query, row])
