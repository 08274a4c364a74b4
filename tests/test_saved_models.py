"""Saved models predict as the fitted ones did, and every classifier copes with poor training rows."""

from __future__ import annotations

import numpy as np
import pytest

from cumulus.ml import classifiers as C


@pytest.mark.parametrize("clf", C.all_classifiers(), ids=lambda c: c.name)
def test_reloaded_model_predicts_the_same(spark, tmp_path, clf):
    # Made-up entities: the label follows the first feature, with two exceptions.
    rows = [(f"s{i:02}", [i / 10, (i * 7 % 11) / 5], int(i > 12) ^ int(i in (3, 20))) for i in range(24)]
    train = spark.createDataFrame(rows, "state string, features array<double>, label int").coalesce(1)
    model = clf.fit(train)
    model.save(f"{tmp_path}/model")
    again = C.load_model(spark, clf.name, f"{tmp_path}/model")
    found = sorted(map(tuple, again.predict(train).collect()))
    assert found == sorted(map(tuple, model.predict(train).collect()))
    if clf.name != "Linear SVM":  # its penalty is too strong for so few rows
        assert {prediction for *_, prediction in found} == {0, 1}


@pytest.mark.parametrize("clf", C.all_classifiers(), ids=lambda c: c.name)
def test_training_rows_of_one_class_or_none(spark, tmp_path, clf):
    # Made-up entities that all carry one label.
    types = "state string, features array<double>, label int"
    for label in (0, 1):
        train = spark.createDataFrame([(f"s{i}", [i / 4, i % 3 / 2], label) for i in range(6)], types).coalesce(1)
        assert {r.prediction for r in clf.fit(train).predict(train).collect()} == {label}
    model = clf.fit(train.where("false"))
    model.save(f"{tmp_path}/model")
    for known in (model, C.load_model(spark, clf.name, f"{tmp_path}/model")):
        assert [r.prediction for r in known.predict(train).collect()] == [0] * 6


def test_row_order_does_not_change_seeded_fits(spark):
    rows = [(f"s{i:02}", [i * 5 % 13 / 4, i * 7 % 11 / 5], int(i * 5 % 13 > 6)) for i in range(26)]
    types = "state string, features array<double>, label int"
    test = spark.createDataFrame(rows, types)
    for clf in (C.random_forest(), C.NeuralNet(max_iter=25)):
        ways = [clf.fit(spark.createDataFrame(r, types).coalesce(1)).predict(test).collect() for r in (rows, rows[::-1])]
        assert ways[0] == ways[1]


def test_larger_penalty_gives_smaller_weights(spark):
    rows = [(f"s{i:02}", [i / 10, (i * 7 % 11) / 5], int(i > 12)) for i in range(24)]
    train = spark.createDataFrame(rows, "state string, features array<double>, label int").coalesce(1)
    sizes = [np.linalg.norm(C.NeuralNet(penalty=p, max_iter=25).fit(train).weights) for p in (0.1, 1.0, 20.0)]
    assert sizes[0] > sizes[1] > sizes[2]


def test_network_gradient_matches_differences():
    rng = np.random.default_rng(1)
    x, y, weights = rng.normal(size=(9, 3)), rng.integers(0, 2, 9), rng.normal(size=3 * 4 + 4 + 4 * 2 + 2)
    slope = C.loss_sums(4)(weights, x, y)[1:]
    for j, unit in enumerate(np.eye(weights.size) * 1e-6):
        rise = C.loss_sums(4)(weights + unit, x, y)[0] - C.loss_sums(4)(weights - unit, x, y)[0]
        assert abs(rise / 2e-6 - slope[j]) < 1e-5


def test_networks_that_descend_together_share_their_jobs(spark, tmp_path):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 4))
    trains = [
        spark.createDataFrame([(f"s{i:02}", v.tolist(), int(v[which] > 0)) for i, v in enumerate(x[:n])], "state string, features array<double>, label int")
        for which, n in ((0, 60), (1, 40), (2, 0))
    ]
    net, sc = C.NeuralNet(hidden=8, max_iter=15), spark.sparkContext

    def jobs_of(group: str, fit):
        sc.setJobGroup(group, group)
        return fit(), len(sc.statusTracker().getJobIdsForGroup(group))

    alone, apart = jobs_of("apart", lambda: [net.fit(t) for t in trains])
    together, shared = jobs_of("together", lambda: net.fit_together(trains))
    assert shared < 0.75 * apart
    for a, b in zip(alone[:2], together[:2], strict=True):
        assert np.allclose(a.weights, b.weights)
    assert [r.prediction for r in together[2].predict(trains[1]).limit(2).collect()] == [r.prediction for r in alone[2].predict(trains[1]).limit(2).collect()]
