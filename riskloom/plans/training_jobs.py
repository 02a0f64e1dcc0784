"""Assembling the training table, then training, tuning, comparing and saving the models.

All jobs of one run share the cached, scaled training data and the
cross-validation results, so the 18 grid points x 5 folds are fitted once.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import sampling as sp
from riskloom.operators import training as tr
from riskloom.operators.feature_stages import FeatureStages
from riskloom.plans.eda_jobs import clean_transactions
from riskloom.plans.feature_jobs import build_features, built_features
from riskloom.plans.segment_jobs import label_customers, labelled_customers
from riskloom.schema import FEATURE_COLUMNS
from riskloom.session import Workspace, lasting_folder

TEST_SIZE, SEED, FOLDS, N_ITER = 0.2, 42, 5, 10


def assembled_training_set(spark: SparkSession, data_dir: str) -> str:
    """Write the training table once per run and return its path."""
    ws = Workspace.of(spark, data_dir)

    def build():
        _, fpath = built_features(spark, data_dir)
        labels_path, _ = labelled_customers(spark, data_dir)
        feats = spark.read.parquet(fpath)
        first = sp.first_row_per_key(feats, "CustomerId", [*sp.nulls_last("_order_time"), F.col("_order_id")])
        labels = spark.read.parquet(labels_path).select("CustomerId", "is_high_risk")
        # The time and id of the transaction that gave the features are kept for reports.
        table = first.join(labels, "CustomerId", "left").select(
            "CustomerId", *FEATURE_COLUMNS, F.col("is_high_risk").cast("int"), "_order_time", "_order_id")
        path = ws.path("training_set")
        table.write.mode("overwrite").parquet(path)
        return path

    return ws.once("assemble_training_set", build)


def assemble_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per customer (its first transaction's) with the customer's proxy label."""
    return spark.read.parquet(assembled_training_set(spark, data_dir)).drop("_order_time", "_order_id")


def training_data(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> tr.TrainingData:
    """The labelled training rows split 80/20 (exact class quotas, seed 42), train rows in
    class-balanced folds, scaled with train-part statistics and cached."""
    def build():
        split = sp.stratified_split(_labelled(spark, data_dir), "CustomerId", "is_high_risk", TEST_SIZE, SEED)
        return _folded(spark, data_dir, split, folds)

    return Workspace.of(spark, data_dir).once("training_data" if folds == FOLDS else f"training_data:{folds}", build)


def training_data_without(spark: SparkSession, data_dir: str, test_customers: DataFrame) -> tr.TrainingData:
    """Like ``training_data``, with the given customers as test part; it holds for all later training in this run."""

    def build():
        held_out = test_customers.select("CustomerId").distinct().withColumn("_held_out", F.lit(True))
        rows = _labelled(spark, data_dir).join(held_out, "CustomerId", "left")
        return _folded(spark, data_dir, rows.withColumn("part", F.when(F.col("_held_out"), F.lit("test")).otherwise(F.lit("train"))).drop("_held_out"))

    return Workspace.of(spark, data_dir).once("training_data", build)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_training_set(spark, data_dir).where(F.col("is_high_risk").isNotNull())


def _folded(spark: SparkSession, data_dir: str, split: DataFrame, folds: int = FOLDS) -> tr.TrainingData:
    """Both steps are written before they are used, as ranking the rows and fitting the scaler read them several times."""
    ws = Workspace.of(spark, data_dir)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = ws.path(f"{name}-{uuid.uuid4().hex}")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    split = stored(split, "split_customers")
    train = sp.stratified_folds(split.where(F.col("part") == "train"), "CustomerId", "is_high_risk", folds, SEED)
    test = split.where(F.col("part") == "test").withColumn("fold", F.lit(None).cast("int"))
    return tr.TrainingData(stored(train.unionByName(test), "folded_customers"), FEATURE_COLUMNS, "CustomerId", "is_high_risk")


def _search(spark: SparkSession, data_dir: str, name: str) -> dict:
    """Mean fold AUC of every point of a model's grid, once per run."""
    points = tr.grid_points(tr.PARAM_GRIDS[name])
    scores = Workspace.of(spark, data_dir).once(
        f"search:{name}", lambda: tr.cross_validate(training_data(spark, data_dir), name, points, FOLDS, SEED))
    return dict(zip(map(str, points), scores))


def fitted_on_train(spark: SparkSession, data_dir: str, name: str, params: dict):
    """The model ``name`` with ``params`` fitted on the whole train part, once per run."""
    data = training_data(spark, data_dir)
    key = f"fit:{name}:{sorted(params.items())}"
    return Workspace.of(spark, data_dir).once(key, lambda: data.pipeline(tr.fit_classifier(data, name, params, SEED)))


def _winner(points: list[dict], scores: list) -> dict:
    best = None
    for i, s in enumerate(scores):
        if s is not None and (best is None or s > scores[best]):
            best = i
    return points[0 if best is None else best]


def saved_versions(spark: SparkSession, data_dir: str) -> tr.ModelVersions:
    """The models trained on a data folder, in a folder that later sessions find again."""
    return tr.ModelVersions(spark, lasting_folder(spark, data_dir))


def trained_models(spark: SparkSession, data_dir: str, kept_for: str | None = None) -> dict:
    """Tune each model by grid search, refit the winner on the whole train part, evaluate on the
    test part, save all three with their feature stages and promote the best for scoring; once per run.

    With ``kept_for``, they are saved with the models of that data folder and none is promoted.
    """
    ws = Workspace.of(spark, data_dir)

    def build():
        data = training_data(spark, data_dir)

        def tuned(name: str) -> dict:
            points = tr.grid_points(tr.PARAM_GRIDS[name])
            winner = _winner(points, list(_search(spark, data_dir, name).values()))
            model = fitted_on_train(spark, data_dir, name, winner)
            return {"params": winner, "metrics": tr.evaluate(model.stages[-1], data), "model": model}

        with ThreadPoolExecutor(max_workers=len(tr.MODEL_NAMES)) as pool:
            results = dict(zip(tr.MODEL_NAMES, pool.map(tuned, tr.MODEL_NAMES)))
        best = None
        for name in tr.MODEL_NAMES:
            auc = results[name]["metrics"]["roc_auc"]
            if auc is not None and (best is None or auc > results[best]["metrics"]["roc_auc"]):
                best = name
        best = best or tr.MODEL_NAMES[0]
        stages_path, _ = built_features(spark, data_dir)
        versions = saved_versions(spark, kept_for or data_dir)
        version = versions.add({n: r["model"] for n, r in results.items()}, FeatureStages.load(spark, stages_path))
        registry = versions.models(version)
        registry.mark_best(best)
        if kept_for is None:
            versions.promote(version, best)
        rows = [(n, str(results[n]["params"]), *[results[n]["metrics"][k] for k in
                 ["accuracy", "precision", "recall", "f1_score", "roc_auc"]], n == best) for n in tr.MODEL_NAMES]
        spark.createDataFrame(rows, "model string, params string, accuracy double, precision double, recall double, "
                                    "f1_score double, roc_auc double, is_best boolean").write.mode("overwrite").parquet(
            ws.path("model_metrics"))
        return {"registry": registry, "results": results, "best": best, "version": version}

    return ws.once("train_models", build)


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tuned model: test-part accuracy, precision, recall, F1, AUC and is_best."""
    trained_models(spark, data_dir)
    return spark.read.parquet(Workspace.of(spark, data_dir).path("model_metrics")).drop("params")


def _fixed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    data = training_data(spark, data_dir)

    def fit():
        model = fitted_on_train(spark, data_dir, name, tr.DEFAULT_PARAMS[name])
        tr.ModelRegistry(spark, ws.path("default_models")).save(name, model)
        return model

    model = ws.once(f"fixed_{name}", fit)
    test = assemble_training_set(spark, data_dir).join(data.test.select("CustomerId"), "CustomerId", "left_semi")
    return tr.predict(model, test, ["CustomerId", "is_high_risk"])


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on the train part; test customers' probability and class."""
    return _fixed(spark, data_dir, "logistic_regression")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 100 fully grown trees (sqrt features per split, seed 42); test predictions."""
    return _fixed(spark, data_dir, "random_forest")


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 trees, depth 3, rate 0.1, seed 42); test predictions."""
    return _fixed(spark, data_dir, "gradient_boosting")


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold AUC of every grid point of each model; the training job refits the winners."""
    trained_models(spark, data_dir)
    tables = []
    for name in tr.MODEL_NAMES:
        points = tr.grid_points(tr.PARAM_GRIDS[name])
        tables.append(tr.search_table(spark, name, points, list(_search(spark, data_dir, name).values())))
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold AUC of ten seeded draws per model grid; each winner is refit and saved."""
    ws = Workspace.of(spark, data_dir)
    tables = []
    for name in tr.MODEL_NAMES:
        points = tr.random_points(tr.PARAM_GRIDS[name], N_ITER, SEED)
        known = _search(spark, data_dir, name)  # the draws are points of the grid
        scores = [known[str(p)] for p in points]
        tables.append(tr.search_table(spark, name, points, scores))

        def refit(name=name, params=_winner(points, scores)):
            model = fitted_on_train(spark, data_dir, name, params)
            return tr.ModelRegistry(spark, ws.path("random_search_models")).save(name, model)

        ws.once(f"random_search_refit_{name}", refit)
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def tune_and_evaluate(spark: SparkSession, data_dir: str, name: str, grid: dict | None = None, draws: int | None = None, folds: int = FOLDS) -> DataFrame:
    """Train one model by name, evaluate it on the test part and save it; a row with its parameters and metrics.

    ``grid`` lists values per hyperparameter, all combined or, with ``draws``, as many random
    combinations. Without a grid the model is trained once with its default parameters.
    """
    name = tr.canonical_name(name)
    data = training_data(spark, data_dir, folds)
    params, mean_auc = tr.DEFAULT_PARAMS[name], None
    if grid:
        points = tr.random_points(grid, draws, SEED) if draws else tr.grid_points(grid)
        scores = tr.cross_validate(data, name, points, folds, SEED)
        params = _winner(points, scores)
        mean_auc = scores[points.index(params)]
    model = data.pipeline(tr.fit_classifier(data, name, params, SEED))
    tr.ModelRegistry(spark, f"{lasting_folder(spark, data_dir)}/named").save(name, model)
    metrics = tr.evaluate(model.stages[-1], data)
    row = (name, {k: None if v is None else float(v) for k, v in params.items()}, mean_auc, *[metrics[k] for k in ("accuracy", "precision", "recall", "f1_score", "roc_auc")])
    return spark.createDataFrame([row], "model string, best_params map<string,double>, mean_auc double, accuracy double, precision double, "
                                        "recall double, f1_score double, roc_auc double")


def train_named_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random forest tuned over a small grid of its own."""
    return tune_and_evaluate(spark, data_dir, "Random_Forest", {"n_estimators": [50, 150], "max_depth": [3, 8]})


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trained model saved by name, loaded back, and scored before and after on the test part."""
    state = trained_models(spark, data_dir)
    registry: tr.ModelRegistry = state["registry"]
    data = training_data(spark, data_dir)
    test = assemble_training_set(spark, data_dir).join(data.test.select("CustomerId"), "CustomerId", "left_semi")
    parts = []
    for name in tr.MODEL_NAMES:
        model = state["results"][name]["model"]
        registry.save(name, model)
        loaded = registry.load(name)
        before = tr.predict(model, test, ["CustomerId"]).select("CustomerId", F.col("probability").alias("probability_before"))
        after = tr.predict(loaded, test, ["CustomerId"]).select("CustomerId", F.col("probability").alias("probability_after"))
        parts.append(before.join(after, "CustomerId").select(F.lit(name).alias("model"), "CustomerId",
                                                             "probability_before", "probability_after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def best_saved_model(spark: SparkSession, data_dir: str):
    """The promoted model, loaded from storage; fails if the models were never trained."""
    return saved_versions(spark, data_dir).load_promoted()


def customer_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training-table customer scored with the best saved model; the table is written."""
    ws = Workspace.of(spark, data_dir)
    model = trained_models(spark, data_dir)["registry"].load_best()

    def build():
        scored = tr.predict(model, assemble_training_set(spark, data_dir), ["CustomerId", "is_high_risk"])
        path = ws.path("customer_risk_scores")
        scored.select("CustomerId", "is_high_risk", F.col("probability").alias("risk_probability"),
                      "prediction").write.mode("overwrite").parquet(path)
        return path

    return spark.read.parquet(ws.once("customer_risk_scores", build))


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, build features, label customers, assemble the training table, train and compare.

    Every step runs anew on the data as it is now, whatever earlier jobs have kept.
    """
    Workspace.renew(spark, data_dir)
    for step in (clean_transactions, build_features, label_customers, assemble_training_set):
        step(spark, data_dir)
    return train_models(spark, data_dir)
