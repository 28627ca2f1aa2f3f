"""Hard negatives against a full sort of all scores, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from custometry.llm import hard_negatives
from custometry.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score long, block long"


def expected(rows, anchors, positives=5, negatives=10):
    rows = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, v, label in rows}
    out = set()
    for a in anchors:
        label, vector = rows[a]
        ranked = sorted((-int(vector @ v), i, other) for i, (other, v) in rows.items() if i != a)
        for ps, p, _ in [r for r in ranked if r[2] == label][:positives]:
            inside = [r for r in ranked if r[2] != label and -30 * ps <= -100 * r[0] <= -90 * ps]
            out |= {(a, p, rank, n, -ps, -ns) for rank, (ns, n, _) in enumerate(inside[:negatives], 1)}
    return out


@pytest.mark.parametrize("block_values", [1 << 19, 12 * 50])
def test_equals_a_full_sort(spark, monkeypatch, block_values):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block_values)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 12))
    labels = rng.integers(0, 4, 400)
    vectors = 0.1 * (centres[labels] + rng.normal(size=(400, 12)))
    vectors[50:120] = vectors[50]  # equal vectors of several labels
    vectors[200] = 0
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows.append((1000, vectors[3].tolist(), 9))  # an anchor alone with its label
    odd = [(None, [0.1] * 12, 1), (2001, None, 1), (2002, [0.1] * 12, None), (2003, [float("nan")] * 12, 1),
           (2004, [None] + [1.0] * 11, 1), (2005, [float("inf")] * 12, 1), (2010, [1e300] * 12, 1), rows[7], rows[7]]
    table = spark.createDataFrame([(*row, 0, 0) for row in rows + odd], SCHEMA)
    found = {tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()}
    assert found == expected(rows, [i for i, *_ in rows if i % 10 == 0]) and len(found) > 500


def test_empty_tables_and_short_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 1.0], 1, 0, 0), (1, [1.0], 1, 0, 0), (2, [0.5], 2, 0, 0), (3, [], 2, 0, 0)], SCHEMA)
    assert mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
    assert [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]
