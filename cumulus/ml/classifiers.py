"""Ten binary classifier families behind one interface: ``fit(train) -> model``,
``model.predict(rows) -> (key, label, prediction)``.

Training and scoring rows stay distributed; only model-sized results (means,
covariances, tree splits, weights) reach the driver. Input rows carry
``key, features array<double>, label int``.

* Nearest neighbours: exact. Training and test rows are cut into blocks of a
  bounded size, which meet on the executors; each pair of blocks keeps the three
  best per test row, and a final window keeps the three best overall.
* Gaussian naive Bayes and QDA: class moments by Spark aggregates; scoring is
  a column expression.
* Linear SVM, decision tree, random forest: MLlib.
* Neural network: loss and gradient are summed over the rows on the executors;
  the driver holds the weights and takes the L-BFGS steps.
* RBF SVM and Gaussian process: stated approximations through seeded random
  Fourier features (Rahimi and Recht, 2007) and a linear MLlib model.
* AdaBoost: discrete boosting of one-split trees over a weight column; each
  round's split search is a single grouped aggregate of weighted class
  histograms, and each stump is applied as a column expression.

Without training rows, every model predicts 0.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cumulus.ml.rows import as_vectors, in_order
from cumulus.plans.storage import exists

SEED = 42


def _x(j: int) -> Column:
    return F.col("features")[j]


def _n_features(rows: DataFrame) -> int:
    first = rows.select(F.size("features")).limit(1).collect()
    if not first:
        raise ValueError("no training rows")
    return int(first[0][0])


def _classes(train: DataFrame) -> dict[int, int]:
    return {int(r["label"]): int(r["count"]) for r in train.groupBy("label").count().collect()}


def _session():
    """The running session; the active-session lookup is per thread, so fall back to the shared one."""
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def _save_json(spark, path: str, payload: dict) -> None:
    spark = spark or _session()
    spark.createDataFrame([(json.dumps(payload),)], "model string").coalesce(1).write.mode("overwrite").text(path)


def _load_json(spark, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


class FittedModel:
    name: str
    key: str = "state"

    def predict(self, rows: DataFrame) -> DataFrame:  # pragma: no cover - interface
        raise NotImplementedError

    def save(self, path: str) -> None:  # pragma: no cover - interface
        raise NotImplementedError


# --------------------------------------------------------------- nearest neighbours


@dataclass
class KNNModel(FittedModel):
    """The ``k`` training rows nearest to each row vote, found exactly.

    Both sides are cut into blocks around the same pivots, a few training rows. The distance
    between two pivots and the radii of their blocks bound all distances between the blocks'
    rows, so a block that must be farther away than ``k`` rows of others never meets the rows.
    The rows around one pivot, however many, are split into parts of about ``chunk_rows``.
    """

    name: str
    train: DataFrame
    n_train: int
    k: int = 3
    chunk_rows: int = 20000
    key: str = "state"

    def pivots(self) -> np.ndarray:
        """A row of features for each ``chunk_rows`` training rows, picked by a hash of the key."""
        n = math.ceil(self.n_train / self.chunk_rows)
        picked = self.train.orderBy(F.xxhash64(self.key), self.key).select("features").limit(n).collect()
        return np.array([r.features for r in picked])

    def in_blocks(self, side: DataFrame, pivots: np.ndarray) -> DataFrame:
        """Rows with the pivot nearest to them (``block``), its distance (``away``) and a hash (``spread``)."""

        @pandas_udf("struct<block int, away double>")
        def nearest(features: pd.Series) -> pd.DataFrame:
            x = np.stack(features)
            block, away = np.zeros(len(x), int), np.full(len(x), np.inf)
            for i, pivot in enumerate(pivots):
                far = np.sqrt(((x - pivot) ** 2).sum(axis=1))
                closer = far < away
                block[closer], away[closer] = i, far[closer]
            return pd.DataFrame({"block": block, "away": away})

        return side.select(self.key, "features", "label", nearest("features").alias("_at")).select(
            self.key, "features", "label", "_at.*", F.abs(F.xxhash64(self.key) % (1 << 40)).alias("spread")
        )

    def meetings(self, test: DataFrame, train: DataFrame, pivots: np.ndarray) -> DataFrame:
        """Which parts of test and training blocks must be compared: test, test_part, train, train_part."""
        measures = F.ceil(F.count("*") / self.chunk_rows).alias("parts"), F.count("*").alias("rows"), F.max("away").alias("radius")
        known = train.groupBy("block").agg(*measures).orderBy("block").toPandas()  # one row for each pivot at most
        centres, k = pivots[known["block"]], self.k

        def needed(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for block in (row for batch in blocks for row in batch.itertuples()):
                between = np.sqrt(((centres - pivots[block.block]) ** 2).sum(axis=1))
                reach = known["radius"].to_numpy() + block.radius
                order = np.argsort(between + reach, kind="stable")
                enough = np.searchsorted(known["rows"].to_numpy()[order].cumsum(), k)
                bound = (between + reach)[order[min(enough, len(order) - 1)]]
                near = known[~(between - reach > bound * (1 + 1e-9))]  # an unknown distance keeps a block
                for part in range(block.parts):
                    for other in near.itertuples():
                        yield pd.DataFrame({"test": block.block, "test_part": part, "train": other.block, "train_part": range(other.parts)})

        return test.groupBy("block").agg(*measures).mapInPandas(needed, "test int, test_part long, train int, train_part long")

    def predict(self, rows: DataFrame) -> DataFrame:
        if self.n_train == 0:
            return rows.select(self.key, "label", F.lit(0).alias("prediction"))
        key, k = self.key, self.k
        met = ["test", "test_part", "train", "train_part"]

        def nearest(test: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(test) and len(train):
                train = train.sort_values(key, kind="stable")
                known, labels = np.stack(train["features"]), train["label"].to_numpy()
                names = train[key].to_numpy()
                for name, label, x in zip(test[key], test["label"], test["features"]):
                    far = ((known - x) ** 2).sum(axis=1)
                    for j in np.argsort(far, kind="stable")[:k]:
                        found.append((name, label, far[j], names[j], labels[j]))
            return pd.DataFrame(found, columns=[key, "label", "_d", "_n", "_l"])

        def grouped(side: DataFrame, by: list[str]):
            """Rows by group, under new column names, as both sides may stem from one table."""
            return side.select(*[F.col(c).alias(c) for c in (key, "features", "label", *by)]).groupBy(*by)

        if self.n_train <= self.chunk_rows:  # one block: test rows come in parts that each meet all of it
            parts = max(1, math.ceil(rows.count() / self.chunk_rows))
            part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
            test = grouped(rows.withColumn("part", part), ["part"])
            train = grouped(self.train.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), ["part"])
        else:
            pivots = self.pivots()
            sides = {"test": self.in_blocks(rows, pivots), "train": self.in_blocks(self.train, pivots)}
            pairs = self.meetings(sides["test"], sides["train"], pivots)
            for side, placed in sides.items():
                parts = placed.groupBy("block").agg(F.ceil(F.count("*") / self.chunk_rows).alias("parts"))
                placed = placed.join(parts, "block").withColumn(f"{side}_part", F.col("spread") % F.col("parts"))
                placed = placed.withColumnRenamed("block", side).join(pairs, [side, f"{side}_part"])
                sides[side] = grouped(placed, met)
            test, train = sides.values()
        types = {f.name: f.dataType.simpleString() for f in rows.schema}
        schema = f"{key} {types[key]}, label int, _d double, _n {types[key]}, _l int"
        w = Window.partitionBy(key).orderBy("_d", "_n")
        best = test.cogroup(train).applyInPandas(nearest, schema).withColumn("_r", F.row_number().over(w))
        votes = best.where(F.col("_r") <= k).groupBy(key, "label").agg(F.avg("_l").alias("_share"))
        return votes.select(key, "label", (F.col("_share") > 0.5).cast("int").alias("prediction"))

    def save(self, path: str) -> None:
        self.train.write.mode("overwrite").parquet(path)
        _save_json(None, f"{path}_settings", {"k": self.k, "chunk_rows": self.chunk_rows})


@dataclass
class NearestNeighbors:
    name: str = "Nearest Neighbors"
    k: int = 3
    chunk_rows: int = 20000

    def fit(self, train: DataFrame, key: str = "state") -> KNNModel:
        kept = train.select(key, "features", "label")
        return KNNModel(self.name, kept, kept.count(), self.k, self.chunk_rows, key)


# --------------------------------------------------------------- Gaussian naive Bayes


@dataclass
class ClassScoreModel(FittedModel):
    """A model whose prediction is the class with the larger column-expression score."""

    name: str
    scores: dict[int, Column]
    params: dict
    key: str = "state"

    def predict(self, rows: DataFrame) -> DataFrame:
        s1 = self.scores.get(1)
        s0 = self.scores.get(0)
        if s1 is None:
            pred = F.lit(0)
        elif s0 is None:
            pred = F.lit(1)
        else:
            pred = F.when(s1 > s0, 1).otherwise(0)
        return rows.select(self.key, "label", pred.cast("int").alias("prediction"))

    def save(self, path: str) -> None:
        _save_json(None, path, self.params)


@dataclass
class GaussianNaiveBayes:
    """Per class: prior, feature means and population variances plus 1e-9 times
    the largest feature variance over all training rows."""

    name: str = "Naive Bayes"
    var_smoothing: float = 1e-9

    def fit(self, train: DataFrame, key: str = "state") -> ClassScoreModel:
        long = train.select("label", F.posexplode("features").alias("j", "x"))
        per_class = long.groupBy("label", "j").agg(F.avg("x").alias("m"), F.var_pop("x").alias("v")).collect()
        overall = long.groupBy("j").agg(F.var_pop("x").alias("v")).collect()
        counts = _classes(train)
        eps = self.var_smoothing * max(((r["v"] or 0.0) for r in overall), default=0.0)
        total = sum(counts.values())
        params = {"eps": eps, "classes": {}}
        for c, n_c in counts.items():
            rows = sorted((r for r in per_class if r["label"] == c), key=lambda r: r["j"])
            means = [float(r["m"]) for r in rows]
            vars_ = [float(r["v"]) + eps for r in rows]
            params["classes"][str(c)] = {"prior": n_c / total, "means": means, "vars": vars_}
        return self.model(params, key)

    def model(self, params: dict, key: str = "state") -> ClassScoreModel:
        scores = {}
        for c, p in params["classes"].items():
            expr = F.lit(math.log(p["prior"]))
            for j, (m, v) in enumerate(zip(p["means"], p["vars"])):
                expr = expr + F.lit(-0.5 * math.log(2.0 * math.pi * v)) - (_x(j) - F.lit(m)) ** 2 / F.lit(2.0 * v)
            scores[int(c)] = expr
        return ClassScoreModel(self.name, scores, params, key)


# --------------------------------------------------------------- QDA


@dataclass
class QuadraticDiscriminant:
    """One full-covariance Gaussian per class.

    Class means, variances and correlations come from MLlib's Summarizer and
    Correlation (tree aggregates over the rows); the driver forms each class's
    sample covariance and inverts one d x d matrix per class. With few rows
    per class the covariance is singular, so ``ridge`` times the mean feature
    variance of all training rows is added to its diagonal.
    """

    name: str = "QDA"
    ridge: float = 1e-3

    def fit(self, train: DataFrame, key: str = "state") -> ClassScoreModel:
        if train.isEmpty():
            return self.model({"classes": {}}, key)
        d = _n_features(train)
        vec = as_vectors(train)
        overall = vec.select(Summarizer.metrics("variance").summary(F.col("fv")).alias("s")).collect()[0]["s"]
        variances = np.nan_to_num(np.asarray(overall["variance"].toArray(), dtype=float), nan=0.0)
        mean_var = float(variances.mean()) if variances.size else 0.0
        lam = self.ridge * (mean_var if mean_var > 0 else 1.0)
        per_class = []
        for c in sorted(_classes(train)):
            part = vec.where(F.col("label") == c)
            summ = part.select(
                Summarizer.metrics("mean", "variance", "count").summary(F.col("fv")).alias("s")
            ).collect()[0]["s"]
            n_c = int(summ["count"])
            mean = np.asarray(summ["mean"].toArray(), dtype=float)
            sd = np.sqrt(np.nan_to_num(np.asarray(summ["variance"].toArray(), dtype=float), nan=0.0))
            if n_c > 1:
                corr = np.asarray(Correlation.corr(part, "fv").collect()[0][0].toArray(), dtype=float)
                cov = np.nan_to_num(corr, nan=0.0) * np.outer(sd, sd)
                np.fill_diagonal(cov, sd**2)
            else:
                cov = np.zeros((d, d))
            per_class.append({"label": c, "n": n_c, "mean": mean, "cov": cov})
        total = sum(r["n"] for r in per_class)
        params = {"ridge": lam, "classes": {}}
        for r in per_class:
            cov = r["cov"] + lam * np.eye(d)
            params["classes"][str(r["label"])] = {"prior": r["n"] / total, "mean": r["mean"].tolist(), "cov": cov.tolist()}
        return self.model(params, key)

    def model(self, params: dict, key: str = "state") -> ClassScoreModel:
        scores = {}
        for c, known in params["classes"].items():
            m, s = known["mean"], np.asarray(known["cov"])
            d = len(m)
            sign, logdet = np.linalg.slogdet(s)
            p = np.linalg.inv(s)
            base = math.log(known["prior"]) - 0.5 * logdet
            dev = [_x(i) - F.lit(float(m[i])) for i in range(d)]
            quad = None
            for i in range(d):
                for j in range(i, d):
                    coef = p[i, j] if i == j else 2.0 * p[i, j]
                    term = F.lit(float(coef)) * dev[i] * dev[j]
                    quad = term if quad is None else quad + term
            scores[int(c)] = F.lit(base) - F.lit(0.5) * quad
        return ClassScoreModel(self.name, scores, params, key)


# --------------------------------------------------------------- MLlib-backed


@dataclass
class MLlibModel(FittedModel):
    name: str
    model: object
    transform: Callable[[DataFrame], DataFrame] | None = None
    key: str = "state"
    extra: dict = field(default_factory=dict)

    def predict(self, rows: DataFrame) -> DataFrame:
        x = self.transform(rows) if self.transform else rows
        return self.model.transform(as_vectors(x)).select(
            self.key, "label", F.col("prediction").cast("int").alias("prediction")
        )

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)
        if self.extra:
            _save_json(None, f"{path}_features", self.extra)


@dataclass
class MLlibClassifier:
    """Wraps an MLlib estimator built from the training size ``n`` and feature count ``d``.

    Iterative solvers run one job per iteration, so the training rows are
    persisted once and held in partitions sized to the data
    (``rows_per_partition``), not spread over every core when they are few.
    """

    name: str
    make: Callable[[int, int], object]
    feature_map: Callable[[int], tuple[Callable[[DataFrame], DataFrame], dict]] | None = None
    rows_per_partition: int = 50000

    def fit(self, train: DataFrame, key: str = "state") -> FittedModel:
        n = train.count()
        if n == 0:
            return ClassScoreModel(self.name, {}, {"classes": {}}, key)
        d = _n_features(train)
        transform, extra = (None, {})
        if self.feature_map is not None:
            transform, extra = self.feature_map(d)
        estimator = self.make(n, d)
        if isinstance(estimator, LinearSVC) and train.select("label").distinct().count() == 1:
            # With one class in the training rows, this predicts that class for every row.
            estimator = LogisticRegression(featuresCol="fv", labelCol="label")
        ordered = in_order(train, key, n, self.rows_per_partition)  # seeded fits depend on row order
        fitted_on = as_vectors(transform(ordered) if transform else ordered).persist()
        try:
            model = estimator.fit(fitted_on)
        finally:
            fitted_on.unpersist()
        return MLlibModel(self.name, model, transform, key, extra)


def random_fourier_features(gamma: float, n_components: int = 256, seed: int = SEED):
    """Feature map z(x) = sqrt(2/D) cos(Wx + b) with W ~ N(0, 2 gamma), b ~ U(0, 2 pi).

    z(x).z(y) approximates exp(-gamma |x - y|^2). The map runs as an
    Arrow-batched pandas UDF: one matrix product per batch.
    """

    def build(d: int):
        rng = np.random.default_rng(seed)
        w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(n_components, d))
        b = rng.uniform(0.0, 2.0 * math.pi, size=n_components)
        scale = math.sqrt(2.0 / n_components)

        @pandas_udf("array<double>")
        def rff(s: pd.Series) -> pd.Series:
            x = np.asarray(s.tolist(), dtype=np.float64).reshape(len(s), d)
            z = scale * np.cos(x @ w.T + b)
            return pd.Series(list(z))

        def transform(df: DataFrame) -> DataFrame:
            return df.withColumn("features", rff(F.col("features")))

        return transform, {"gamma": gamma, "components": n_components, "seed": seed, "inputs": d}

    return build


def linear_svm(c: float = 0.025) -> MLlibClassifier:
    """Hinge loss with penalty C: MLlib's regParam = 1 / (C n), features unscaled."""
    return MLlibClassifier(
        "Linear SVM",
        lambda n, d: LinearSVC(featuresCol="fv", labelCol="label", regParam=1.0 / (c * n), standardization=False, maxIter=100, tol=1e-4),
    )


def rbf_svm(gamma: float = 2.0, c: float = 1.0, n_components: int = 256) -> MLlibClassifier:
    """Kernel SVM approximated by a linear SVM on random Fourier features (seed 42)."""
    return MLlibClassifier(
        "RBF SVM",
        lambda n, d: LinearSVC(featuresCol="fv", labelCol="label", regParam=1.0 / (c * n), standardization=False, maxIter=100, tol=1e-4),
        random_fourier_features(gamma, n_components),
    )


def gaussian_process(length_scale: float = 1.0, n_components: int = 256) -> MLlibClassifier:
    """GP classifier in weight space: L2 logistic regression (prior N(0, I) on the
    weights) over random Fourier features of the unit-amplitude RBF kernel; the
    kernel stays fixed (seed 42)."""
    gamma = 1.0 / (2.0 * length_scale**2)
    return MLlibClassifier(
        "Gaussian Process",
        lambda n, d: LogisticRegression(
            featuresCol="fv", labelCol="label", regParam=1.0 / n, elasticNetParam=0.0,
            fitIntercept=False, standardization=False, maxIter=200,
        ),
        random_fourier_features(gamma, n_components),
    )


def decision_tree(max_depth: int = 5) -> MLlibClassifier:
    return MLlibClassifier(
        "Decision Tree",
        lambda n, d: DecisionTreeClassifier(featuresCol="fv", labelCol="label", maxDepth=max_depth, impurity="gini", seed=SEED),
    )


def random_forest(max_depth: int = 5, n_trees: int = 10) -> MLlibClassifier:
    return MLlibClassifier(
        "Random Forest",
        lambda n, d: RandomForestClassifier(
            featuresCol="fv", labelCol="label", maxDepth=max_depth, numTrees=n_trees,
            featureSubsetStrategy="1", seed=SEED,
        ),
    )


# --------------------------------------------------------------- neural network


def _layers(weights: np.ndarray, d: int, hidden: int) -> list[np.ndarray]:
    """Hidden weights and biases, output weights and biases, as views of one vector."""
    cuts = np.cumsum([d * hidden, hidden, hidden * 2])
    w1, b1, w2, b2 = np.split(weights, cuts)
    return [w1.reshape(d, hidden), b1, w2.reshape(hidden, 2), b2]


def loss_sums(hidden: int) -> Callable:
    """A function that sums the cross-entropy of a block of rows and its gradient, as one vector.

    It is sent to the tasks as a whole, so executors need no copy of this package.
    """

    def sums(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        d, rows = x.shape[1], np.arange(len(y))
        w1, b1, w2, b2 = np.split(weights, np.cumsum([d * hidden, hidden, hidden * 2]))
        active = np.maximum(x @ w1.reshape(d, hidden) + b1, 0.0)
        out = active @ w2.reshape(hidden, 2) + b2
        log_p = out - np.logaddexp(out[:, :1], out[:, 1:])
        miss = np.exp(log_p)
        miss[rows, y] -= 1.0
        back = (miss @ w2.reshape(hidden, 2).T) * (active > 0)
        slopes = [x.T @ back, back.sum(0), active.T @ miss, miss.sum(0)]
        return np.concatenate([[-log_p[rows, y].sum()], *(part.ravel() for part in slopes)])

    return sums


def descent(weights: np.ndarray, max_iter: int, tol: float = 1e-6, memory: int = 10) -> Generator:
    """L-BFGS with step halving. Yields weights, is sent their (value, gradient), and returns the best.

    The caller evaluates the loss, so that several descents can share its passes over the data.
    """
    value, slope = yield weights
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        step, shares = slope.copy(), []
        for s, y in reversed(pairs):
            shares.append(s @ step / (s @ y))
            step -= shares[-1] * y
        step *= pairs[-1][0] @ pairs[-1][1] / (pairs[-1][1] @ pairs[-1][1]) if pairs else 1.0 / max(1.0, np.linalg.norm(slope))
        for (s, y), share in zip(pairs, reversed(shares)):
            step += s * (share - y @ step / (s @ y))
        size = 1.0
        new_value, new_slope = yield weights - step
        while not new_value <= value - 1e-4 * size * (slope @ step) and size > 1e-9:
            size /= 2.0
            new_value, new_slope = yield weights - size * step
        gain = value - new_value
        if not gain > 0.0:
            break
        s, y = -size * step, new_slope - slope
        if s @ y > 1e-12 * (y @ y):
            pairs = [*pairs, (s, y)][-memory:]
        weights, value, slope = weights + s, new_value, new_slope
        if gain <= tol * max(1.0, abs(value)):
            break
    return weights


@dataclass
class NeuralNetModel(FittedModel):
    name: str
    weights: np.ndarray
    inputs: int
    hidden: int
    key: str = "state"

    def predict(self, rows: DataFrame) -> DataFrame:
        w1, b1, w2, b2 = _layers(self.weights, self.inputs, self.hidden)

        @pandas_udf("int")
        def larger_output(features: pd.Series) -> pd.Series:
            out = np.maximum(np.stack(features) @ w1 + b1, 0.0) @ w2 + b2
            return pd.Series((out[:, 1] > out[:, 0]).astype("int32"))

        return rows.select(self.key, "label", larger_output("features").alias("prediction"))

    def save(self, path: str) -> None:
        _save_json(None, path, {"weights": self.weights.tolist(), "inputs": self.inputs, "hidden": self.hidden})


@dataclass
class NeuralNet:
    """One hidden layer of rectified units and two outputs, trained by L-BFGS.

    The loss is the mean cross-entropy plus ``penalty`` / (2 n) times the sum of
    squared weights (biases are free). Each evaluation is one Spark job that sums
    loss and gradient over blocks of rows; only those sums reach the driver.
    Networks for several training sets descend together and share these jobs.
    """

    name: str = "Neural Net"
    hidden: int = 100
    penalty: float = 1.0
    max_iter: int = 1000
    rows_per_partition: int = 50000

    def fit(self, train: DataFrame, key: str = "state") -> FittedModel:
        return self.fit_together([train], key)[0]

    def fit_together(self, trains: list[DataFrame], key: str = "state") -> list[FittedModel]:
        """A network for each training set, the same as if it were fitted alone."""
        hidden, of_block = self.hidden, loss_sums(self.hidden)
        sizes = [train.count() for train in trains]
        models: dict[int, FittedModel] = {i: ClassScoreModel(self.name, {}, {"classes": {}}, key) for i, n in enumerate(sizes) if not n}
        inputs = {i: _n_features(trains[i]) for i, n in enumerate(sizes) if n}

        def blocks_of(i: int):
            def block(rows):
                held = list(rows)
                if held:
                    yield i, (np.array([r["features"] for r in held], dtype=float), np.array([r["label"] for r in held]))

            return in_order(trains[i], key, sizes[i], self.rows_per_partition).select("features", "label").rdd.mapPartitions(block)

        free = {i: np.repeat([1.0, 0.0, 1.0, 0.0], [d * hidden, hidden, hidden * 2, 2]) for i, d in inputs.items()}
        descents, asked = {}, {}
        for i, d in inputs.items():
            start = np.random.default_rng(SEED).uniform(-1.0, 1.0, free[i].size) * math.sqrt(6.0 / (d + hidden)) * free[i]
            descents[i] = descent(start, self.max_iter)
            asked[i] = next(descents[i])
        if not asked:
            return [models[i] for i in range(len(trains))]

        def added(a: dict, b: dict) -> dict:
            return a | {i: a[i] + part if i in a else part for i, part in b.items()}

        blocks = _session().sparkContext.union([blocks_of(i) for i in inputs]).persist()
        try:
            while asked:
                now = dict(asked)
                sums = blocks.filter(lambda b: b[0] in now).map(lambda b: {b[0]: of_block(now[b[0]], *b[1])}).treeReduce(added)
                for i, weights in now.items():
                    held_back = self.penalty / sizes[i] * weights * free[i]
                    mean = sums[i] / sizes[i]
                    try:
                        asked[i] = descents[i].send((mean[0] + held_back @ weights / 2.0, mean[1:] + held_back))
                    except StopIteration as end:
                        del asked[i]
                        models[i] = NeuralNetModel(self.name, end.value, inputs[i], hidden, key)
            return [models[i] for i in range(len(trains))]
        finally:
            blocks.unpersist()


# --------------------------------------------------------------- AdaBoost


@dataclass
class Stump:
    feature: int | None
    threshold: float | None
    left: float
    right: float
    alpha: float

    def vote(self) -> Column:
        if self.feature is None:
            p = F.lit(self.left)
        else:
            p = F.when(_x(self.feature) <= F.lit(self.threshold), F.lit(self.left)).otherwise(F.lit(self.right))
        return p


def candidate_thresholds(train: DataFrame, d: int, max_bins: int = 32) -> list[np.ndarray]:
    """Split candidates per feature: midpoints between consecutive distinct
    approximate quantiles (``max_bins`` of them, min and max included).

    With at most ``max_bins`` training rows every distinct value is a
    quantile, so the candidates are all midpoints between neighbouring values;
    beyond that the feature is binned, as tree learners do at scale. One
    aggregate over the training rows; the result is d x max_bins numbers.
    """
    probs = [k / max_bins for k in range(max_bins + 1)]
    long = train.select(F.posexplode("features").alias("j", "x"))
    rows = long.groupBy("j").agg(F.percentile_approx("x", probs, 10000).alias("q")).collect()
    cands = [np.array([]) for _ in range(d)]
    for r in rows:
        v = np.unique(np.asarray(r["q"], dtype=float))
        cands[int(r["j"])] = (v[:-1] + v[1:]) / 2.0 if v.size > 1 else np.array([])
    return cands


def _bin_column(cands: list[np.ndarray]) -> Column:
    """Per exploded (j, x): the number of feature j's candidates below x."""
    arrays = F.array(*[F.array(*[F.lit(float(t)) for t in c]).cast("array<double>") for c in cands])
    return F.size(F.filter(F.element_at(arrays, F.col("j") + 1), lambda t: t < F.col("x")))


def best_stump(hist: list, cands: list[np.ndarray]) -> tuple[int | None, float | None, float, float, float]:
    """Gini-best single split from weighted class histograms per (feature, bin).

    ``hist`` rows carry j, b (bin), p (weight of label 1) and q (weight of
    label 0). Rows with bin < k fall left of candidate k. Returns feature,
    threshold, left and right predictions and the weighted error.
    """
    total_p = total_q = 0.0
    per_feature: dict[int, dict[int, tuple[float, float]]] = {}
    for r in hist:
        per_feature.setdefault(int(r["j"]), {})[int(r["b"])] = (float(r["p"] or 0.0), float(r["q"] or 0.0))
    any_j = next(iter(per_feature.values()), {})
    total_p = sum(v[0] for v in any_j.values())
    total_q = sum(v[1] for v in any_j.values())
    total = total_p + total_q

    def gini(p: float, q: float) -> float:
        w = p + q
        return 0.0 if w <= 0 else w * (1.0 - (p / w) ** 2 - (q / w) ** 2)

    best = (gini(total_p, total_q), None, None, 1.0 if total_p > total_q else 0.0, 1.0 if total_p > total_q else 0.0)
    for j in sorted(per_feature):
        bins = per_feature[j]
        lp = lq = 0.0
        for k, thr in enumerate(cands[j], start=1):
            p_k, q_k = bins.get(k - 1, (0.0, 0.0))
            lp, lq = lp + p_k, lq + q_k
            rp, rq = total_p - lp, total_q - lq
            if lp + lq <= 0 or rp + rq <= 0:
                continue
            g = gini(lp, lq) + gini(rp, rq)
            if g < best[0] - 1e-12:
                best = (g, j, float(thr), 1.0 if lp > lq else 0.0, 1.0 if rp > rq else 0.0)
    _, j, thr, left, right = best
    if j is None:
        err = (total_q if left == 1.0 else total_p) / total if total > 0 else 0.0
    else:
        lp = lq = 0.0
        for k in range(0, int(np.searchsorted(cands[j], thr)) + 1):
            p_k, q_k = per_feature[j].get(k, (0.0, 0.0))
            lp, lq = lp + p_k, lq + q_k
        rp, rq = total_p - lp, total_q - lq
        miss = (lq if left == 1.0 else lp) + (rq if right == 1.0 else rp)
        err = miss / total if total > 0 else 0.0
    return j, thr, left, right, err


@dataclass
class AdaBoostModel(FittedModel):
    name: str
    stumps: list[Stump]
    key: str = "state"

    def decision(self) -> Column:
        total = F.lit(0.0)
        for s in self.stumps:
            total = total + F.lit(s.alpha) * (F.lit(2.0) * s.vote() - F.lit(1.0))
        return total

    def predict(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.key, "label", (self.decision() > 0).cast("int").alias("prediction"))

    def save(self, path: str) -> None:
        _save_json(None, path, {"stumps": [s.__dict__ for s in self.stumps]})


@dataclass
class AdaBoost:
    """Discrete boosting (learning rate 1) of one-split trees for up to 50 rounds.

    Round t fits a stump under weights w, takes its weighted error e, gives it
    weight ln((1 - e) / e) and multiplies the weights of misclassified rows by
    (1 - e) / e, renormalising. It stops early on e = 0 (that stump with
    weight 1 ends the ensemble) or e >= 1/2 (the stump is dropped, or kept
    alone if it is the first).

    Each round is one aggregate: weighted label sums per (feature, bin) over
    fixed split candidates, from which the driver picks the Gini-best split
    among at most d x max_bins model-sized rows. The weights are persisted
    each round and checkpointed every few rounds to bound the lineage.
    """

    name: str = "AdaBoost"
    rounds: int = 50
    checkpoint_every: int = 5
    max_bins: int = 32

    def fit(self, train: DataFrame, key: str = "state") -> AdaBoostModel:
        n = train.count()
        if n == 0:
            return AdaBoostModel(self.name, [], key)
        d = _n_features(train)
        cands = candidate_thresholds(train, d, self.max_bins)
        bins = _bin_column(cands)
        data = train.select(key, "features", "label").withColumn("w", F.lit(1.0 / n))
        stumps: list[Stump] = []
        previous = None
        for t in range(self.rounds):
            long = data.select("label", "w", F.posexplode("features").alias("j", "x"))
            hist = (
                long.withColumn("b", bins)
                .groupBy("j", "b")
                .agg(
                    F.sum(F.when(F.col("label") == 1, F.col("w")).otherwise(0.0)).alias("p"),
                    F.sum(F.when(F.col("label") == 0, F.col("w")).otherwise(0.0)).alias("q"),
                )
                .collect()
            )
            if previous is not None:
                previous.unpersist()
            previous = data  # the next weights are computed from these
            j, thr, lp, rp, err = best_stump(hist, cands)
            stump = Stump(j, thr, lp, rp, 1.0)
            if err <= 0.0:
                stumps.append(stump)
                break
            if err >= 0.5:
                if not stumps:
                    stumps.append(stump)
                break
            stump.alpha = math.log((1.0 - err) / err)
            stumps.append(stump)
            factor = (1.0 - err) / err
            miss = stump.vote() != F.col("label").cast("double")
            data = data.withColumn(
                "w", F.col("w") * F.when(miss, F.lit(factor)).otherwise(F.lit(1.0)) / F.lit(2.0 * (1.0 - err))
            )
            if (t + 1) % self.checkpoint_every == 0:
                data = data.checkpoint(eager=True)
            else:
                data = data.persist()
        for held in (previous, data):
            held.unpersist()
        return AdaBoostModel(self.name, stumps, key)


def load_model(spark, name: str, path: str, key: str = "state") -> FittedModel:
    """The fitted model that ``save`` wrote to ``path`` for the classifier called ``name``."""
    if name == NearestNeighbors.name:
        train = spark.read.parquet(path)
        return KNNModel(name, train, train.count(), key=key, **_load_json(spark, f"{path}_settings"))
    for family in (GaussianNaiveBayes, QuadraticDiscriminant):
        if name == family.name:
            return family().model(_load_json(spark, path), key)
    if name == AdaBoost.name:
        return AdaBoostModel(name, [Stump(**s) for s in _load_json(spark, path)["stumps"]], key)
    if not exists(spark, f"{path}/metadata"):
        params = _load_json(spark, path)
        if "weights" in params:
            return NeuralNetModel(name, np.array(params["weights"]), params["inputs"], params["hidden"], key)
        return ClassScoreModel(name, {}, params, key)  # fitted without training rows
    model, transform, extra = DefaultParamsReader.loadParamsInstance(path, spark.sparkContext), None, {}
    if exists(spark, f"{path}_features"):
        extra = _load_json(spark, f"{path}_features")
        transform, _ = random_fourier_features(extra["gamma"], extra["components"], extra["seed"])(extra["inputs"])
    return MLlibModel(name, model, transform, key, extra)


def all_classifiers() -> list:
    """The ten families, in scoreboard order."""
    return [
        NearestNeighbors(),
        linear_svm(),
        rbf_svm(),
        gaussian_process(),
        decision_tree(),
        random_forest(),
        NeuralNet(),
        AdaBoost(),
        GaussianNaiveBayes(),
        QuadraticDiscriminant(),
    ]
