"""Training, tuning, evaluation and storage of the three risk classifiers.

The learners make all fits of a search
in the same passes over the rows (``logistic``, ``boosting``, ``forests``). A saved
model is a ``PipelineModel`` (scaler -> assembler -> classifier) that scores batches and streams.
"""

from __future__ import annotations

import itertools
import math
import random
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.boosting import BoostedTrees, BoostingFit, boost, staged_log_odds
from riskloom.operators.feature_stages import FeatureStages
from riskloom.operators.features import StandardScaler
from riskloom.operators.forests import RandomForestLearner, feature_cuts, held_out_probabilities
from riskloom.operators.logistic import LinearFit, LogisticModel, fit_logistic
from riskloom.operators.metrics import classification_metrics, roc_auc
from riskloom.operators.row_blocks import fit_all, row_blocks

MODEL_NAMES = ["logistic_regression", "random_forest", "gradient_boosting"]
ROWS_PER_PARTITION = 100_000  # rows per partition of the cached training data
JOINED_BLOCKS = 16  # blocks that boosting takes as one where a task holds them all

# Hyperparameter grids per model: lists of values per parameter, in search order.
PARAM_GRIDS = {
    "logistic_regression": {"c": [0.01, 0.1, 1.0, 10.0]},
    "random_forest": {"n_estimators": [100, 200], "max_depth": [5, 10, None]},
    "gradient_boosting": {"n_estimators": [100, 200], "learning_rate": [0.01, 0.1], "max_depth": [3, 5]},
}
DEFAULT_PARAMS = {
    "logistic_regression": {"c": 1.0},
    "random_forest": {"n_estimators": 100, "max_depth": None},
    "gradient_boosting": {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 3},
}


def canonical_name(name: str) -> str:
    key = name.strip().lower()
    if key not in MODEL_NAMES:
        raise ValueError(f"unknown model {name!r}; expected one of {MODEL_NAMES}")
    return key


def random_forest(params: dict, seed: int = 42, edges: list[list[float]] | None = None) -> RandomForestLearner:
    """A learner of forests; a missing ``max_depth`` means fully grown trees."""
    depth = params.get("max_depth")
    return RandomForestLearner(int(params.get("n_estimators", 100)), None if depth is None else int(depth), seed, edges)


def grid_points(grid: dict) -> list[dict]:
    """Every combination of a grid, the first parameter varying slowest."""
    keys = list(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*[grid[k] for k in keys])]


def random_points(grid: dict, n_iter: int, seed: int = 42) -> list[dict]:
    """``n_iter`` distinct seeded draws from the grid (all of it, in seeded order, if smaller)."""
    points = grid_points(grid)
    return random.Random(seed).sample(points, min(n_iter, len(points)))


def scaler_stage(train: DataFrame, features: Sequence[str]) -> SQLTransformer:
    """Fit mean / population std on the train part; an SQLTransformer adding ``<f>__z`` columns."""
    model = StandardScaler(features).fit(train)
    terms = []
    for c in features:
        mean, std = model.stats[c]
        mean = 0.0 if mean is None else float(mean)
        centred = f"(CAST(`{c}` AS DOUBLE) - ({mean!r}))"
        if std is None or std == 0 or math.isnan(std):
            terms.append(f"{centred} AS `{c}__z`")
        else:
            terms.append(f"{centred} / ({float(std)!r}) AS `{c}__z`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(terms)} FROM __THIS__")


def assembler_stage(features: Sequence[str]) -> VectorAssembler:
    # "keep" lets rejected scoring requests (missing features) pass as NaN; their scores are masked.
    return VectorAssembler(inputCols=[f"{c}__z" for c in features], outputCol="features", handleInvalid="keep")


def positive_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("_p1", vector_to_array("probability")[1])


class TrainingData:
    """The scaled train and test parts of a labelled table, cached once for all fits."""

    def __init__(self, table: DataFrame, features: Sequence[str], key: str, label: str, part: str = "part",
                 fold: str = "fold"):
        self.features, self.key, self.label = list(features), key, label
        train = table.where(F.col(part) == "train")
        self.scaler = scaler_stage(train, self.features)
        self.assembler = assembler_stage(self.features)
        prep = self.assembler.transform(self.scaler.transform(table)).select(
            key, F.col(label).cast("double").alias("label"), part, fold, "features")
        # Tree learners depend on partitions and on the order of rows, so both follow from the
        # rows alone: the same data and seed give the same model on any cluster.
        parts = max(1, -(-table.count() // ROWS_PER_PARTITION))
        self.all = prep.repartition(parts, key).sortWithinPartitions(key).persist(StorageLevel.MEMORY_AND_DISK)
        self.train = self.all.where(F.col(part) == "train")
        self.test = self.all.where(F.col(part) == "test")
        self.n_train = self.train.count()
        self.refits: dict = {}  # classifiers that searches have fitted on the whole train part

    @cached_property
    def blocks(self):
        """The train part as blocks of arrays."""
        return row_blocks(self.train)

    @cached_property
    def edges(self) -> list[list[float]]:
        """Each feature's cut values, close to its quantiles in the train part."""
        return feature_cuts(self.train)

    def release(self) -> None:
        self.all.unpersist()
        if "blocks" in self.__dict__:
            self.blocks.unpersist()

    def pipeline(self, fitted) -> PipelineModel:
        return PipelineModel(stages=[self.scaler, self.assembler, fitted])


def _key(name: str, params: dict) -> tuple:
    return name, tuple(sorted(params.items(), key=str))


def _boosted(data: TrainingData, fits: list[BoostingFit], n_trees: int) -> list:
    edges = data.edges
    return fit_all(data.blocks, fits, lambda rows, some: boost(rows, edges, some, n_trees), JOINED_BLOCKS)


def _search_logistic(data: TrainingData, points: Sequence[dict], folds: int, seed: int) -> DataFrame:
    left_out = [*range(1, folds + 1), None]
    fits = [LinearFit(float(p.get("c", 1.0)), k) for k in left_out for p in points]
    found = np.array(fit_all(data.blocks, fits, fit_logistic)).reshape(len(left_out), len(points), -1)
    for p, w in zip(points, found[-1]):
        data.refits[_key("logistic_regression", p)] = LogisticModel.of(coefficients=w[:-1].tolist(), intercept=float(w[-1]))
    return _held_out_scores(data, {k: lambda x, w=w: 1 / (1 + np.exp(-(x @ w[:, :-1].T + w[:, -1]))) for k, w in zip(left_out, found)})


def _search_boosting(data: TrainingData, points: Sequence[dict], folds: int, seed: int) -> DataFrame:
    """Points that differ only in their number of trees share a fit: its first trees are the smaller model."""
    shape = lambda p: (float(p.get("learning_rate", 0.1)), int(p.get("max_depth", 3)))
    shapes, sizes = list(dict.fromkeys(map(shape, points))), [int(p.get("n_estimators", 100)) for p in points]
    left_out = [*range(1, folds + 1), None]
    found = _boosted(data, [BoostingFit(*s, k) for k in left_out for s in shapes], max(sizes))
    at = [shapes.index(shape(p)) for p in points]
    for p, i, n in zip(points, at, sizes):
        data.refits[_key("gradient_boosting", p)] = BoostedTrees.of_fit(found[folds * len(shapes) + i], n)
    stages = sorted(set(sizes))
    which = [stages.index(n) for n in sizes]

    def of_fold(k: int) -> Callable:
        fits = found[(k - 1) * len(shapes) : k * len(shapes)]
        return lambda x: 1 / (1 + np.exp(-np.stack([staged_log_odds(f, x, stages) for f in fits], axis=1)[:, at, which]))

    return _held_out_scores(data, {k: of_fold(k) for k in range(1, folds + 1)})


def _search_forest(data: TrainingData, points: Sequence[dict], folds: int, seed: int) -> DataFrame:
    """One forest per fold holds all points: its first trees, read down to the points' depths."""
    wanted = [(int(p.get("n_estimators", 100)), p.get("max_depth")) for p in points]
    return held_out_probabilities(data.train, data.edges, wanted, folds, seed)


_SEARCHES = {"logistic_regression": _search_logistic, "random_forest": _search_forest, "gradient_boosting": _search_boosting}


def _held_out_scores(data: TrainingData, predict: dict[int, Callable]) -> DataFrame:
    """(point, fold, label, score) of every train row under the fits that left its fold out."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, fold = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            x = batch.column(0).flatten().to_numpy().reshape(len(label), -1)
            for k in np.unique(fold).tolist():
                of = fold == k
                scores = predict[k](x[of])
                n, n_points = scores.shape
                yield pa.RecordBatch.from_arrays([pa.array(np.tile(np.arange(n_points), n)), pa.array(np.full(scores.size, k, np.int64)),
                                                  pa.array(np.repeat(label[of], n_points)), pa.array(scores.ravel())], names=["point", "fold", "label", "score"])

    # Scoring takes far longer than reading the rows, so small data are dealt to all tasks, too.
    rows = data.train.select(vector_to_array("features"), "label", "fold")
    slots = rows.sparkSession.sparkContext.defaultParallelism
    if data.blocks.getNumPartitions() < slots:
        rows = rows.repartition(slots)
    return rows.mapInArrow(scored, "point long, fold long, label double, score double")


def cross_validate(data: TrainingData, name: str, points: Sequence[dict], folds: int = 5, seed: int = 42) -> list[float | None]:
    """Mean held-out-fold AUC of each parameter point, over the folds that have both classes.

    All fits of the search are made in the same passes over the rows. Fits on the whole
    train part are made along with them where that needs no extra pass, and kept in ``data.refits``.
    """
    # The AUC reads the scores twice, and making them again would repeat the whole search.
    scores = _SEARCHES[name](data, points, folds, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = probability_auc(scores, "label", "score", by=["point", "fold"]).collect()
    finally:
        scores.unpersist()
    values = [[r["roc_auc"] for r in sorted(found, key=lambda r: r["fold"]) if r["point"] == i and r["roc_auc"] is not None] for i in range(len(points))]
    return [sum(v) / len(v) if v else None for v in values]


def probability_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """``roc_auc`` of scores between 0 and 1, which are ordered within ranges of fixed width."""
    return roc_auc(df, label, score, by, bucket=F.floor(F.col(score) * 1024))


def fit_classifier(data: TrainingData, name: str, params: dict, seed: int = 42):
    """The classifier ``name`` fitted on the whole train part.

    Logistic regression minimises summed log-loss + ||w||^2 / (2C) with an unpenalised intercept.
    """
    name = canonical_name(name)
    if _key(name, params) in data.refits:
        return data.refits[_key(name, params)]
    if name == "random_forest":
        return random_forest(params, seed, data.edges).fit(data.train)
    if name == "logistic_regression":
        w = fit_all(data.blocks, [LinearFit(float(params.get("c", 1.0)))], fit_logistic)[0]
        return LogisticModel.of(coefficients=w[:-1].tolist(), intercept=float(w[-1]))
    fit = BoostingFit(float(params.get("learning_rate", 0.1)), int(params.get("max_depth", 3)))
    n_trees = int(params.get("n_estimators", 100))
    return BoostedTrees.of_fit(_boosted(data, [fit], n_trees)[0], n_trees)


def search_table(spark: SparkSession, name: str, points: Sequence[dict], scores: Sequence[float | None]) -> DataFrame:
    """Rows of (model, c, n_estimators, max_depth, learning_rate, mean_auc, is_winner)."""
    best = None
    for i, s in enumerate(scores):
        if s is not None and (best is None or s > scores[best]):
            best = i
    rows = [(name, p.get("c"), p.get("n_estimators"), p.get("max_depth"), p.get("learning_rate"), s, i == best)
            for i, (p, s) in enumerate(zip(points, scores))]
    return spark.createDataFrame(rows, "model string, c double, n_estimators int, max_depth int, "
                                       "learning_rate double, mean_auc double, is_winner boolean")


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """keep columns, probability of class 1 and prediction (1 when probability > 0.5)."""
    scored = model.transform(df)
    p = vector_to_array("probability")[1]
    return scored.select(*keep, p.alias("probability")).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def evaluate(model, data: TrainingData) -> dict:
    """accuracy, precision, recall, f1_score and roc_auc of a fitted classifier on the test part."""
    scored = positive_probability(model.transform(data.test)).withColumn("_pred", (F.col("_p1") > 0.5).cast("int"))
    m = classification_metrics(scored, "label", "_pred").first()
    a = probability_auc(scored, "label", "_p1").first()["roc_auc"]
    return {"accuracy": m["accuracy"], "precision": m["precision"], "recall": m["recall"],
            "f1_score": m["f1_score"], "roc_auc": a}


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class ModelRegistry:
    """Models saved by name under one folder; saving a name again replaces the older copy."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{canonical_name(name)}"

    def save(self, name: str, model: PipelineModel) -> str:
        path = self.path(name)
        model.write().overwrite().save(path)
        return path

    def load(self, name: str) -> PipelineModel:
        path = self.path(name)
        if not path_exists(self.spark, path):
            raise FileNotFoundError(f"no saved model named {canonical_name(name)!r} under {self.root}")
        return PipelineModel.load(path)

    def mark_best(self, name: str) -> None:
        frame = self.spark.createDataFrame([(canonical_name(name),)], "model string")
        frame.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_best")

    def best_name(self) -> str:
        if not path_exists(self.spark, f"{self.root}/_best"):
            raise FileNotFoundError(f"no best model has been marked under {self.root}; train the models first")
        return self.spark.read.parquet(f"{self.root}/_best").first()["model"]

    def load_best(self) -> PipelineModel:
        return self.load(self.best_name())


class ModelVersions:
    """Versions of the models, each with the feature stages they were trained on; the one promoted last scores."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def add(self, models: dict[str, PipelineModel], stages: FeatureStages) -> str:
        """Save a version; returns its name."""
        version = uuid.uuid4().hex
        registry = self.models(version)
        with ThreadPoolExecutor(max_workers=len(models)) as pool:
            list(pool.map(registry.save, models, models.values()))
        stages.save(self.spark, f"{self.root}/{version}/stages")
        return version

    def models(self, version: str) -> ModelRegistry:
        return ModelRegistry(self.spark, f"{self.root}/{version}/models")

    def stages(self, version: str) -> FeatureStages:
        return FeatureStages.load(self.spark, f"{self.root}/{version}/stages")

    def promote(self, version: str, name: str) -> None:
        row = self.spark.createDataFrame([(version, canonical_name(name))], "version string, model string")
        row.withColumn("promoted_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.root}/promotions")

    def promoted(self) -> tuple[str, str]:
        """The version and the name of the model that scores; fails if none was ever promoted."""
        path = f"{self.root}/promotions"
        if not path_exists(self.spark, path):
            raise FileNotFoundError(f"no saved model under {self.root}; train the models first")
        row = self.spark.read.parquet(path).orderBy(F.desc("promoted_at")).first()
        return row["version"], row["model"]

    def load_promoted(self) -> PipelineModel:
        version, name = self.promoted()
        return self.models(version).load(name)
