"""Model jobs: fixed predictions against reference SQL, the rest against the laws
every classifier must keep, and the metric formulas on hand-made rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.ml import classifiers as C
from cumulus.ml import jobs as J
from cumulus.ml.rows import in_order
from tests.compare import assert_same


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize(
    "job,statement",
    [
        (J.assemble_features, J.ASSEMBLED_ROWS_SQL),
        (J.train_test_split, J.TRAIN_TEST_SPLIT_SQL),
        (J.nearest_neighbors_classifier, J.NEAREST_NEIGHBORS_SQL),
        (J.naive_bayes_classifier, J.NAIVE_BAYES_SQL),
        (J.binary_metrics, J.BINARY_METRICS_SQL),
    ],
    ids=["assemble", "split", "knn", "naive_bayes", "binary_metrics"],
)
def test_fixed_model_jobs_match_sql(spark, base, job, statement):
    assert_same(job(spark, base), base, statement)


@pytest.mark.parametrize(
    "job",
    [
        J.linear_svm_classifier,
        J.rbf_svm_classifier,
        J.gaussian_process_classifier,
        J.decision_tree_classifier,
        J.random_forest_classifier,
        J.neural_net_classifier,
        J.adaboost_classifier,
        J.qda_classifier,
    ],
)
def test_classifier_laws(spark, base, job):
    split = J.train_test_split(spark, base)
    test_states = {r.state for r in split.where("is_test").collect()}
    rows = job(spark, base).collect()
    assert {r.state for r in rows} == test_states
    assert len(rows) == len(test_states)
    assert all(r.prediction in (0, 1) for r in rows)


def _ring(spark, n=120):
    # Made-up points for the test: an inner disc labelled 1 inside a ring labelled 0.
    import math

    rows = []
    for i in range(n):
        a = 2 * math.pi * i / n
        r = 0.3 if i % 2 == 0 else 1.2
        rows.append((f"p{i:03d}", [r * math.cos(a), r * math.sin(a)], 1 if r < 1 else 0))
    return spark.createDataFrame(rows, "state string, features array<double>, label int")


@pytest.mark.parametrize("clf", [C.rbf_svm(), C.gaussian_process(), C.QuadraticDiscriminant(), C.NearestNeighbors()],
                         ids=["rbf_svm", "gp", "qda", "knn"])
def test_nonlinear_models_fit_a_ring(spark, clf):
    data = _ring(spark)
    preds = clf.fit(data).predict(data)
    acc = preds.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).collect()[0][0]
    assert acc >= 0.9


def test_adaboost_separates_a_threshold(spark):
    rows = [(f"s{i:02d}", [float(i), float(i % 3)], 1 if i >= 10 else 0) for i in range(20)]
    data = spark.createDataFrame(rows, "state string, features array<double>, label int")
    preds = C.AdaBoost().fit(data).predict(data)
    assert preds.where("label != prediction").count() == 0


def test_decision_tree_nodes_laws(spark, base):
    from cumulus.ml.rows import split

    nodes = J.decision_tree_nodes(spark, base).collect()
    rows = J.sweep_rows(spark, base)
    by_k = {}
    for n in nodes:
        by_k.setdefault(n.k, {})[n.node_id] = n
    assert set(by_k) == {-0.5, 0.0, 0.5}
    features = set(J.FEATURE_COLUMNS)
    for k, tree in by_k.items():
        train, _ = split(rows.where(F.col("k") == k).drop("k"))
        assert tree[0].parent_id is None and tree[0].depth == 0
        assert tree[0].n_rows == train.count()
        for n in tree.values():
            assert n.depth <= 5 and n.prediction in (0, 1)
            kids = [c for c in tree.values() if c.parent_id == n.node_id]
            if n.is_leaf:
                assert not kids and n.feature is None and n.threshold is None
            else:
                assert len(kids) == 2 and n.feature in features
                assert sum(c.n_rows for c in kids) == n.n_rows


def test_knn_chunks_give_the_same_neighbours(spark):
    data = _ring(spark, 90)
    train = data.where(F.substring("state", 4, 1).isin("0", "2", "4", "6", "8"))
    test = data.where(~F.substring("state", 4, 1).isin("0", "2", "4", "6", "8"))
    one = {r.state: r.prediction for r in C.NearestNeighbors(chunk_rows=100000).fit(train).predict(test).collect()}
    many = {r.state: r.prediction for r in C.NearestNeighbors(chunk_rows=7).fit(train).predict(test).collect()}
    assert one == many and len(one) == test.count()


def test_far_blocks_never_meet(spark):
    """Rows lie around twelve far places. Neighbours are found as when every row meets every other."""
    rng = np.random.default_rng(8)
    places = rng.normal(size=(12, 3)) * 100
    x = np.concatenate([places[rng.integers(12, size=600)] + rng.normal(size=(600, 3)), np.repeat(places[:1], 80, axis=0)])
    rows = spark.createDataFrame([(f"r{i:03}", v.tolist(), int(rng.integers(2))) for i, v in enumerate(x)], "state string, features array<double>, label int")
    train, test = rows.where("hash(state) % 3 != 0"), rows.where("hash(state) % 3 = 0")
    whole = {r.state: r.prediction for r in C.NearestNeighbors().fit(train).predict(test).collect()}
    model = C.NearestNeighbors(chunk_rows=15).fit(train)
    assert {r.state: r.prediction for r in model.predict(test).collect()} == whole
    pivots = model.pivots()
    sides = [model.in_blocks(side, pivots) for side in (test, train)]
    blocks = [side.groupBy("block").agg((F.count("*") / 15).alias("n")).select(F.sum(F.ceil("n"))).first()[0] for side in sides]
    met = model.meetings(*sides, pivots)
    assert met.count() == met.distinct().count() < 0.3 * blocks[0] * blocks[1]


@pytest.mark.parametrize("chunk_rows", [20000, 7])
def test_neighbours_of_rows_from_one_table_can_be_counted(spark, tmp_path, chunk_rows):
    rows = [(f"s{i:02}", [i / 7, i % 5 / 3], i % 2) for i in range(30)]
    spark.createDataFrame(rows, "state string, features array<double>, label int").write.parquet(str(tmp_path / "rows"))
    table = spark.read.parquet(str(tmp_path / "rows"))
    model = C.NearestNeighbors(chunk_rows=chunk_rows).fit(table.where("state < 's20'"))
    assert model.predict(table.where("state >= 's20'")).count() == 10


def test_training_rows_are_sorted_in_few_partitions(spark):
    """However wide the session shuffles, one task doesn't hold a sort for each part of a shuffle."""
    rows = spark.createDataFrame([(f"s{i * 7 % 40:02}", [float(i)], i % 2) for i in range(40)], "state string, features array<double>, label int")
    held = in_order(rows, "state", 40)
    assert [r.state for r in held.collect()] == [f"s{i:02}" for i in range(40)]
    assert held.rdd.getNumPartitions() == 1 and "CoalescedRDD" not in held.rdd.toDebugString().decode()
    parts = in_order(rows, "state", 40, 15).rdd.glom().collect()
    assert len(parts) == 3 and [r.state for part in parts for r in part] == [f"s{i:02}" for i in range(40)]
