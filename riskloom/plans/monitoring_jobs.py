"""Watching the models: drift of new data, validation by slices, explained scores and moves between segments."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import drift, shapley
from riskloom.operators import training as tr
from riskloom.operators.feature_stages import FeatureStages
from riskloom.operators.rfm import rfm_metrics
from riskloom.operators.sampling import first_row_per_key, nulls_last
from riskloom.operators.scoring import validate_requests
from riskloom.operators.segments import fit_segments
from riskloom.plans.eda_jobs import clean_transactions
from riskloom.plans.extract_jobs import ingest_transaction_extract
from riskloom.plans.feature_jobs import built_features
from riskloom.plans.segment_jobs import KMEANS_K, KMEANS_MAX_ITER, KMEANS_SEED, KMEANS_STARTS, labelled_customers
from riskloom.plans.training_jobs import (
    assemble_training_set,
    assembled_training_set,
    best_saved_model,
    customer_risk_scores,
    trained_models,
    training_data,
)
from riskloom.schema import FEATURE_COLUMNS, WOE_COLUMNS
from riskloom.session import Workspace
from riskloom.sources.tables import read_score_requests

NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS if c not in WOE_COLUMNS]
LATER_WINDOW = "2025-04-01T00:00:00Z"


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the extract transactions has moved from the rows that the feature stages were fitted on.

    Numbers are compared in tenths of the fitted rows, categories value by value.
    """
    stages = FeatureStages.load(spark, built_features(spark, data_dir)[0])
    fitted, new = stages.filled(clean_transactions(spark, data_dir)), stages.filled(ingest_transaction_extract(spark, data_dir))
    cuts = drift.upper_cuts(fitted, NUMERIC_FEATURES, 10)
    bins = {c: drift.bin_of(c, cuts[c]) if c in cuts else F.col(c) for c in FEATURE_COLUMNS}
    return drift.stability_index(fitted, new, bins)


def monitor_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's requests, rejections, mean score, and drift from the customers that the models were trained on.

    A request counts once, in the month of its first delivery. The drift of the score and of the
    feature that moved most are given; a month without valid requests has neither.
    """
    customers = customer_risk_scores(spark, data_dir).select("CustomerId", "risk_probability").join(assemble_training_set(spark, data_dir), "CustomerId")
    ws = Workspace.of(spark, data_dir)
    model = best_saved_model(spark, data_dir)

    def build():
        once = first_row_per_key(read_score_requests(spark, data_dir), "request_id", nulls_last("received_at"))
        checked = validate_requests(once.withColumn("month", F.date_format("received_at", "yyyy-MM")), keep=("request_id", "month"))
        path = ws.path("monitored_requests")
        scored = model.transform(checked).withColumn("risk_probability", vector_to_array("probability")[1])
        scored.select("month", "valid", "risk_probability", *FEATURE_COLUMNS).write.mode("overwrite").parquet(path)
        return path

    requests = spark.read.parquet(ws.once("monitored_requests", build))
    watched = [*FEATURE_COLUMNS, "risk_probability"]
    cuts = drift.upper_cuts(customers, watched, 10)
    moved = drift.stability_index(customers, requests.where("valid"), {c: drift.bin_of(c, cuts[c]) for c in watched}, by="month")
    order = F.create_map(*[F.lit(v) for i, c in enumerate(FEATURE_COLUMNS) for v in (c, -i)])
    is_score = F.col("feature") == "risk_probability"
    most = F.max(F.when(~is_score, F.struct("psi", order[F.col("feature")].alias("order"), "feature")))
    drifted = moved.groupBy("month").agg(F.max(F.when(is_score, F.col("psi"))).alias("score_psi"), most.alias("most"))
    months = requests.groupBy("month").agg(F.count("*").alias("requests"), F.count_if(~F.col("valid")).alias("rejected"),
                                           F.avg(F.when(F.col("valid"), F.col("risk_probability"))).alias("mean_probability"))
    return months.join(F.broadcast(drifted), "month", "left").select(
        "month", "requests", "rejected", "mean_probability", "score_psi", F.col("most.feature").alias("drifted_feature"), F.col("most.psi").alias("feature_psi"))


def explain_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature adds to a customer's log-odds under the logistic regression, a row per customer and term."""
    model = trained_models(spark, data_dir)["registry"].load("logistic_regression")
    learned = model.stages[-1].learned
    x = vector_to_array("features")
    terms = [F.struct(F.lit(c).alias("term"), (x[i] * w).alias("contribution")) for i, (c, w) in enumerate(zip(FEATURE_COLUMNS, learned["coefficients"]))]
    terms.append(F.struct(F.lit("intercept").alias("term"), F.lit(learned["intercept"]).alias("contribution")))
    scored = model.transform(assemble_training_set(spark, data_dir))
    rows = scored.select("CustomerId", F.explode(F.array(*terms)).alias("t"), vector_to_array("probability")[1].alias("risk_probability"))
    return rows.select("CustomerId", "t.term", "t.contribution", "risk_probability")


def explain_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Shapley value of each feature in a customer's log-odds under the boosted trees, a row per customer and term."""
    model = trained_models(spark, data_dir)["registry"].load("gradient_boosting")
    base, found = shapley.leaves(model.stages[-1].learned["first"], model.stages[-1].trees())

    @F.arrow_udf("array<double>")
    def explained(x: pa.Array) -> pa.Array:
        rows = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)
        return pa.array(list(shapley.shapley_values(found, rows)), pa.list_(pa.float64()))

    scored = model.transform(assemble_training_set(spark, data_dir)).withColumn("values", explained(vector_to_array("features")))
    terms = [F.struct(F.lit(c).alias("term"), F.col("values")[i].alias("contribution")) for i, c in enumerate(FEATURE_COLUMNS)]
    terms.append(F.struct(F.lit("base").alias("term"), F.lit(float(base)).alias("contribution")))
    rows = scored.select("CustomerId", F.explode(F.array(*terms)).alias("t"), vector_to_array("probability")[1].alias("risk_probability"))
    return rows.select("CustomerId", "t.term", "t.contribution", "risk_probability")


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best model on customers it was not trained on, by band of probability, segment and month."""
    held_out = training_data(spark, data_dir).test.select("CustomerId")
    customers = spark.read.parquet(assembled_training_set(spark, data_dir)).join(held_out, "CustomerId", "left_semi")
    segments = spark.read.parquet(labelled_customers(spark, data_dir)[0]).select("CustomerId", F.when(F.col("is_high_risk") == 1, F.lit("High Risk")).otherwise(F.col("Cluster").cast("string")).alias("segment"))
    scored = tr.predict(trained_models(spark, data_dir)["registry"].load_best(), customers, ["CustomerId", "is_high_risk", "_order_time"])
    scored = scored.join(segments, "CustomerId", "left")
    band = sum(((F.col("probability") >= k / 10).cast("int") for k in range(1, 10)), F.lit(0))
    slices = {"calibration": F.concat(F.lit("0."), band), "segment": F.col("segment"), "month": F.substring("_order_time", 1, 7)}
    named = F.explode(F.array(*[F.struct(F.lit(k).alias("section"), v.alias("slice")) for k, v in slices.items()]))
    return scored.select("*", named.alias("s")).groupBy("s.section", "s.slice").agg(
        F.count("*").alias("customers"), F.avg("probability").alias("mean_probability"), F.avg("is_high_risk").alias("high_risk_share"),
        F.avg((F.col("prediction") == F.col("is_high_risk")).cast("double")).alias("accuracy"))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers moved from each segment of the first quarter to each segment of the time after."""
    rows = clean_transactions(spark, data_dir).where("CustomerId is not null and TransactionStartTime is not null")
    later = F.col("TransactionStartTime") >= LATER_WINDOW  # the texts sort like the times

    def segmented(window: DataFrame, name: str) -> DataFrame:
        rfm = rfm_metrics(window)
        return fit_segments(rfm, KMEANS_K, KMEANS_SEED, KMEANS_STARTS, KMEANS_MAX_ITER).transform(rfm).select("CustomerId", F.col("Cluster").alias(name))

    moved = segmented(rows.where(~later), "segment_before").join(segmented(rows.where(later), "segment_after"), "CustomerId", "full")
    return moved.groupBy("segment_before", "segment_after").agg(F.count("*").alias("customers"))
