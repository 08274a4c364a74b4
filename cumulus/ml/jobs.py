"""Model jobs over a data set folder: each takes ``(spark, base_dir)``.

Model rows come from the written labelled tables, so the feature chain runs
once per job and every classifier reads a short lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.ml import classifiers as C
from cumulus.ml.evaluation import best_per_group, compare, confusion_metrics, fit_all
from cumulus.ml.rows import assemble, split, with_split
from cumulus.ml.trees import tree_nodes
from cumulus.operators.features import FEATURE_COLUMNS
from cumulus.plans import jobs as batch
from cumulus.plans import reference_sql as R
from cumulus.plans.storage import delivery_dir, exists, mark_complete, run_dir, write_table
from cumulus.plans.study import SWEEP_KS
from cumulus.sources.readers import table_path


def model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete rows of the above-mean labelled table: state, features, label."""
    return assemble(batch.label_states_above_mean(spark, base_dir), FEATURE_COLUMNS)


def sweep_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete rows of every k of the threshold sweep: k, state, features, label."""
    swept = batch.label_threshold_sweep(spark, base_dir)
    complete = swept.dropna(how="any", subset=["label", *FEATURE_COLUMNS])
    return complete.select(
        "k",
        "state",
        F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
        F.col("label").cast("int").alias("label"),
    )


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model rows of the labelled state table: a 16-feature array and the label."""
    return model_rows(spark, base_dir)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model row with ``is_test`` from the seeded hash of its state name."""
    return with_split(model_rows(spark, base_dir)).select("state", "label", "is_test")


def _predict_with(clf, spark: SparkSession, base_dir: str) -> DataFrame:
    train, test = split(model_rows(spark, base_dir))
    return clf.fit(train).predict(test)


def nearest_neighbors_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Majority label of the three nearest training states (exact search)."""
    return _predict_with(C.NearestNeighbors(), spark, base_dir)


def linear_svm_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Soft-margin linear SVM with C = 0.025."""
    return _predict_with(C.linear_svm(), spark, base_dir)


def rbf_svm_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian-kernel SVM (gamma 2, C 1) through random Fourier features, seed 42."""
    return _predict_with(C.rbf_svm(), spark, base_dir)


def gaussian_process_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian-process classifier, RBF length 1, in weight space with random features, seed 42."""
    return _predict_with(C.gaussian_process(), spark, base_dir)


def decision_tree_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-5 Gini decision tree."""
    return _predict_with(C.decision_tree(), spark, base_dir)


def random_forest_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded forest of ten depth-5 trees, one candidate feature per split."""
    return _predict_with(C.random_forest(), spark, base_dir)


def neural_net_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """One hidden layer of 100 units with an L2 penalty of 1, up to 1000 iterations."""
    return _predict_with(C.NeuralNet(), spark, base_dir)


def adaboost_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 50 rounds of discrete boosting of one-split trees."""
    return _predict_with(C.AdaBoost(), spark, base_dir)


def naive_bayes_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian naive Bayes."""
    return _predict_with(C.GaussianNaiveBayes(), spark, base_dir)


def qda_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quadratic discriminant analysis with a small documented ridge."""
    return _predict_with(C.QuadraticDiscriminant(), spark, base_dir)


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and metrics of the two classifiers with fixed predictions."""
    train, test = split(model_rows(spark, base_dir))
    fixed = (C.NearestNeighbors(), C.GaussianNaiveBayes())
    preds = [clf.fit(train).predict(test).withColumn("clf", F.lit(clf.name)) for clf in fixed]
    return confusion_metrics(reduce(DataFrame.unionByName, preds), ["clf"], [(clf.name,) for clf in fixed])


def classifier_scoreboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the ten classifiers on one split, keep the fitted models and write the scores."""
    out = run_dir(spark, "classifier_scoreboard")
    train, test = split(model_rows(spark, base_dir))
    board, models = compare(C.all_classifiers(), train, test)
    for name, model in models.items():
        model.save(f"{out}/models/{_slug(name)}")
    write_table(board.coalesce(1), f"{out}/scoreboard")
    return spark.read.parquet(f"{out}/scoreboard")


def _slug(name: str) -> str:
    return name.replace(" ", "_").lower()


def run_sweep(spark: SparkSession, rows: DataFrame, out: str, ks=SWEEP_KS, classifiers=None, parallelism: int = 8):
    """Score the classifiers at each k; save each k's models and write the union of scores.

    All fits are independent and are submitted together (see ``fit_all``), but the
    neural networks of all k share their passes over the rows; predictions of every fit are scored in one grouped
    aggregate. A model that an earlier, stopped run saved in ``out`` is loaded
    instead of fitted. Returns (scoreboard, {k: {name: model}}).
    """
    halves = {k: split(rows.where(F.col("k") == F.lit(float(k))).drop("k")) for k in ks}
    spark = rows.sparkSession

    def task(clf, at: list):
        def run():
            places = {k: f"{out}/models/k={k}/{_slug(clf.name)}" for k in at}
            done = [k for k in at if exists(spark, f"{places[k]}_complete/_SUCCESS")]
            models = {k: C.load_model(spark, clf.name, places[k]) for k in done}
            rest = [k for k in at if k not in done]
            trains = [halves[k][0] for k in rest]
            fitted = clf.fit_together(trains) if isinstance(clf, C.NeuralNet) else map(clf.fit, trains)
            for k, model in zip(rest, fitted):
                model.save(places[k])
                mark_complete(spark, f"{places[k]}_complete")
                models[k] = model
            return [
                (k, clf.name, models[k], models[k].predict(halves[k][1]).select(F.lit(float(k)).alias("k"), F.lit(clf.name).alias("clf"), "*"))
                for k in at
            ]

        return run

    tasks = []
    for clf in classifiers() if classifiers else C.all_classifiers():
        tasks += [task(clf, at) for at in ([list(ks)] if isinstance(clf, C.NeuralNet) else [[k] for k in ks])]
    results = [scored for fits in fit_all(tasks, parallelism) for scored in fits]
    all_models: dict = {}
    for k, name, model, _ in results:
        all_models.setdefault(k, {})[name] = model
    union = reduce(DataFrame.unionByName, [pred for *_, pred in results])
    board = confusion_metrics(union, ["k", "clf"], [(float(k), name) for k, name, *_ in results]).select("k", "clf", "accuracy", "precision", "recall", "f1")
    write_table(board.coalesce(1), f"{out}/scoreboard")
    return spark.read.parquet(f"{out}/scoreboard"), all_models


def threshold_sweep_scoreboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten classifiers scored at each of the three label thresholds: 30 rows."""
    out = run_dir(spark, "threshold_sweep_scoreboard")
    board, _ = run_sweep(spark, sweep_rows(spark, base_dir), out)
    return board


def best_classifier_per_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per threshold, the classifier with the best F1 on the test half."""
    return best_per_group(threshold_sweep_scoreboard(spark, base_dir), "k")


def score_states_with_saved_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every complete state with the saved model that did best at each threshold.

    The models of a delivery are fitted and saved once; later calls, also in new
    sessions, load them from the shared folder.
    """
    inputs = ("county_reports", "state_reports", "mask_survey", "college_reports")
    out = delivery_dir(spark, "saved_models", *[table_path(base_dir, name) for name in inputs])
    if not exists(spark, f"{out}/scoreboard/_SUCCESS"):
        run_sweep(spark, sweep_rows(spark, base_dir), out)
    chosen = best_per_group(spark.read.parquet(f"{out}/scoreboard"), "k").select("k", "clf").collect()
    states = batch.label_threshold_sweep(spark, base_dir).dropna(subset=FEATURE_COLUMNS)
    features = F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features")
    scored = spark.createDataFrame([], "k double, state string, clf string, label int, prediction int")
    for k, clf in chosen:
        at_k = states.where(F.col("k") == k)
        model = C.load_model(spark, clf, f"{out}/models/k={k}/{_slug(clf)}")
        found = model.predict(at_k.select("state", features, F.lit(0).alias("label"))).select("state", "prediction")
        known = at_k.select("k", "state", F.lit(clf).alias("clf"), "label")
        scored = scored.unionByName(known.join(found, "state"))
    return scored


def decision_tree_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes of the depth-5 tree fitted at each label threshold, with feature names."""
    rows = sweep_rows(spark, base_dir)
    tables = []
    for k in SWEEP_KS:
        train, _ = split(rows.where(F.col("k") == F.lit(float(k))).drop("k"))
        model = C.decision_tree().fit(train)
        tables.append(tree_nodes(spark, model.model, FEATURE_COLUMNS).select(F.lit(float(k)).alias("k"), "*"))
    return reduce(DataFrame.unionByName, tables)


# Reference SQL (DuckDB) for the model jobs whose results are fully determined.

_MODEL_ROWS_CTE = f"""
model_rows AS (
  SELECT state, [{R.FEATURE_LIST}]::DOUBLE[] AS features, label FROM labelled
  WHERE label IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in FEATURE_COLUMNS)}),
split AS (SELECT *, substr(md5('42:' || state), 1, 1) < '8' AS is_test FROM model_rows),
tr AS (SELECT * FROM split WHERE NOT is_test),
te AS (SELECT * FROM split WHERE is_test)
"""

_CHAIN = R.with_ctes(*R.FEATURE_CHAIN, R.LABELLED_CTE, _MODEL_ROWS_CTE)

ASSEMBLED_ROWS_SQL = _CHAIN + "SELECT state, features, label FROM model_rows"

TRAIN_TEST_SPLIT_SQL = _CHAIN + "SELECT state, label, is_test FROM split"

_KNN_CTE = """
, dist AS (
  SELECT te.state, te.label, tr.state AS ts, tr.label AS tl,
         list_sum(list_transform(list_zip(te.features, tr.features), lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS d
  FROM te, tr),
nn AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY d, ts) AS rn FROM dist),
knn AS (SELECT state, label, CAST(CASE WHEN 2 * sum(tl) > count(*) THEN 1 ELSE 0 END AS INTEGER) AS prediction
        FROM nn WHERE rn <= 3 GROUP BY state, label)
"""

NEAREST_NEIGHBORS_SQL = _CHAIN + _KNN_CTE + "SELECT * FROM knn"

_NB_CTE = """
, tr_long AS (SELECT t.label, r.j, t.features[r.j] AS x FROM tr t, range(1, 17) r(j)),
te_long AS (SELECT t.state, t.label, r.j, t.features[r.j] AS x FROM te t, range(1, 17) r(j)),
cls AS (SELECT label AS c, j, avg(x) AS m, var_pop(x) AS v FROM tr_long GROUP BY label, j),
eps AS (SELECT 1e-9 * max(v) AS e FROM (SELECT j, var_pop(x) AS v FROM tr_long GROUP BY j)),
pri AS (SELECT label AS c, count(*)::DOUBLE / (SELECT count(*) FROM tr) AS p FROM tr GROUP BY label),
jll AS (
  SELECT t.state, t.label, c.c,
    ln(any_value(pri.p)) + sum(-0.5 * ln(2 * pi() * (c.v + eps.e)) - (t.x - c.m) * (t.x - c.m) / (2 * (c.v + eps.e))) AS s
  FROM te_long t JOIN cls c ON t.j = c.j JOIN pri ON pri.c = c.c CROSS JOIN eps
  GROUP BY t.state, t.label, c.c),
nb AS (
  SELECT state, label, CAST(CASE WHEN coalesce(max(s) FILTER (WHERE c = 1), -1e308)
                                   > coalesce(max(s) FILTER (WHERE c = 0), -1e308) THEN 1 ELSE 0 END AS INTEGER) AS prediction
  FROM jll GROUP BY state, label)
"""

NAIVE_BAYES_SQL = _CHAIN + _NB_CTE + "SELECT * FROM nb"

BINARY_METRICS_SQL = _CHAIN + _KNN_CTE + _NB_CTE + """
, preds AS (SELECT 'Nearest Neighbors' AS clf, * FROM knn UNION ALL SELECT 'Naive Bayes' AS clf, * FROM nb),
cnt AS (
  SELECT clf,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM preds GROUP BY clf),
m AS (
  SELECT *,
    CASE WHEN tp + fp + tn + fn = 0 THEN NULL ELSE (tp + tn)::DOUBLE / (tp + fp + tn + fn) END AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
  FROM cnt)
SELECT clf, tp, fp, tn, fn, accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""
