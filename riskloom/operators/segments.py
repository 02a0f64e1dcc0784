"""Customer segments from k-means on standardised RFM values, and the proxy risk label."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.features import StandardScaler, StandardScalerModel
from riskloom.schema import RFM_COLUMNS
from riskloom.sources.state import read_params, write_params

ROWS_PER_PARTITION = 100_000
Z_COLUMNS = ["Recency_z", "Frequency_z", "Monetary_z"]


def standardise_rfm(rfm: DataFrame, scaler: StandardScalerModel | None = None) -> tuple[DataFrame, StandardScalerModel]:
    """Customers with a Recency, with population-std z-scores of R, F and M (x - mean when constant)."""
    cust = rfm.where(F.col("Recency").isNotNull())
    if scaler is None:
        scaler = StandardScaler(RFM_COLUMNS).fit(cust)
    z = cust.select("*", *[scaler.expr(c).alias(f"{c}_z") for c in RFM_COLUMNS])
    return z, scaler


def nearest(z_cols: Sequence[str], centroids: Sequence[Sequence[float]]) -> Column:
    """struct(distance, cluster) of the nearest centroid; squared Euclidean, lower id on ties."""
    options = []
    for i, c in enumerate(centroids):
        d = None
        for col, v in zip(z_cols, c):
            term = (F.col(col) - F.lit(float(v))) * (F.col(col) - F.lit(float(v)))
            d = term if d is None else d + term
        options.append(F.struct(d.alias("distance"), F.lit(i).alias("Cluster")))
    return F.array_min(F.array(*options))


def assign_segments(rfm: DataFrame, centroids: Sequence[Sequence[float]], key: str = "CustomerId") -> DataFrame:
    """Each customer with a Recency assigned to the nearest of the given centroids in z-space."""
    z, _ = standardise_rfm(rfm)
    best = nearest(Z_COLUMNS, centroids)
    return z.select(key, best["Cluster"].cast("int").alias("Cluster"), best["distance"].alias("distance"))


class SegmentModel:
    """Fitted segmentation: RFM scaling and centroids numbered by engagement (0 = least)."""

    def __init__(self, scaler: StandardScalerModel, centroids: list[list[float]], cost: float, seed: int):
        self.scaler, self.centroids, self.cost, self.seed = scaler, centroids, cost, seed

    def transform(self, rfm: DataFrame, key: str = "CustomerId") -> DataFrame:
        z, _ = standardise_rfm(rfm, self.scaler)
        best = nearest(Z_COLUMNS, self.centroids)
        return z.select(key, best["Cluster"].cast("int").alias("Cluster"), *Z_COLUMNS)

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        write_params(spark, {"stats": {c: list(v) for c, v in self.scaler.stats.items()},
                             "centroids": self.centroids, "cost": self.cost, "seed": self.seed}, path, overwrite)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        p = read_params(spark, path)
        return cls(StandardScalerModel(p["stats"]), p["centroids"], p["cost"], p["seed"])


def _in_fixed_order(z: DataFrame) -> DataFrame:
    """The points in partitions and an order that follow from the values alone, as random starts depend on both."""
    points = z.select(*RFM_COLUMNS, *Z_COLUMNS)
    parts = max(1, -(-points.count() // ROWS_PER_PARTITION))
    return points.repartition(parts, *RFM_COLUMNS).sortWithinPartitions(*RFM_COLUMNS)


def fit_segments(rfm: DataFrame, k: int = 3, seed: int = 42, starts: int = 10, max_iter: int = 300,
                 parallelism: int = 4) -> SegmentModel:
    """k-means on standardised R, F, M: the best of ``starts`` seeded runs by within-cluster
    sum of squares, each run to a fixed point (tolerance 0) or ``max_iter`` rounds.

    The standardised points are cached once and the runs are submitted from at least
    ``parallelism`` driver threads, so Spark schedules them side by side. Centroids are
    renumbered by ascending mean Frequency + mean Monetary (unscaled), ties by
    lower mean Recency, so cluster 0 is the least engaged segment.
    """
    z, scaler = standardise_rfm(rfm)
    points = VectorAssembler(inputCols=Z_COLUMNS, outputCol="features").transform(
        _in_fixed_order(z)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Of a table that is not cached itself, a run keeps the vectors at hand, so its rounds do not decode the cached rows again.
        vectors = points.select("features")

        def run(i: int):
            km = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=1e-9, featuresCol="features")
            model = km.fit(vectors)
            return i, model.summary.trainingCost, model

        # A round of a run has a task per partition; small data would leave most slots idle.
        side_by_side = max(1, parallelism, points.sparkSession.sparkContext.defaultParallelism // points.rdd.getNumPartitions())
        with ThreadPoolExecutor(max_workers=side_by_side) as pool:
            runs = list(pool.map(run, range(starts)))
        i, cost, model = min(runs, key=lambda r: (r[1], r[0]))
        centers = [list(map(float, c)) for c in model.clusterCenters()]
        scored = model.transform(points)
        prof = scored.groupBy("prediction").agg(
            F.avg("Frequency").alias("f"), F.avg("Monetary").alias("m"), F.avg("Recency").alias("r")).collect()
        present_ids = {row["prediction"]: row for row in prof}
        order = sorted(range(len(centers)), key=lambda c: (
            (present_ids[c]["f"] + present_ids[c]["m"]) if c in present_ids else float("inf"),
            present_ids[c]["r"] if c in present_ids else float("inf"), c))
        ordered = [centers[c] for c in order]
        return SegmentModel(scaler, ordered, float(cost), seed + i)
    finally:
        points.unpersist()


def segment_profile(assigned: DataFrame, rfm: DataFrame, key: str = "CustomerId") -> DataFrame:
    """Per non-empty cluster: customers, unscaled mean frequency and monetary value, their sum
    as score, and is_high_risk = 1 for the lowest score (lowest cluster on ties)."""
    j = assigned.select(key, "Cluster").join(rfm.select(key, "Frequency", "Monetary"), key)
    prof = j.groupBy("Cluster").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("Frequency").alias("mean_frequency"),
        F.avg("Monetary").alias("mean_monetary"))
    prof = prof.withColumn("score", F.col("mean_frequency") + F.col("mean_monetary"))
    low = prof.agg(F.min(F.struct("score", "Cluster")).alias("_low")).first()["_low"]
    high_risk = low["Cluster"] if low is not None else None
    return prof.select(
        F.col("Cluster").cast("int"), "customers", "mean_frequency", "mean_monetary", "score",
        F.when(F.col("Cluster") == F.lit(high_risk), 1).otherwise(0).cast("int").alias("is_high_risk"))


def risk_labels(assigned: DataFrame, rfm: DataFrame, profile: DataFrame, key: str = "CustomerId") -> DataFrame:
    """Per assigned customer: R, F, M, Cluster, is_high_risk and Cluster_Label."""
    hr = profile.select("Cluster", "is_high_risk")
    j = assigned.select(key, "Cluster").join(rfm.select(key, *RFM_COLUMNS), key).join(F.broadcast(hr), "Cluster", "left")
    label = F.coalesce(F.col("is_high_risk"), F.lit(0)).cast("int")
    return j.select(key, *RFM_COLUMNS, F.col("Cluster").cast("int"), label.alias("is_high_risk"),
                    F.when(label == 1, F.lit("High Risk")).otherwise(F.lit("Low Risk")).alias("Cluster_Label"))


def attach_labels(transactions: DataFrame, labels: DataFrame, key: str = "CustomerId") -> DataFrame:
    """Every transaction with its customer's is_high_risk and Cluster_Label (NULL when unlabelled)."""
    lab = labels.select(key, "is_high_risk", "Cluster_Label")
    return transactions.join(lab, key, "left").select(*transactions.columns, "is_high_risk", "Cluster_Label")


def label_distribution(labels: DataFrame, labelled_transactions: DataFrame) -> DataFrame:
    """Rows per is_high_risk at the 'customers' and 'transactions' levels, ranked by rows."""
    from pyspark.sql import Window

    c = labels.groupBy("is_high_risk").agg(F.count(F.lit(1)).alias("rows")).withColumn("level", F.lit("customers"))
    t = labelled_transactions.groupBy("is_high_risk").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "level", F.lit("transactions"))
    both = c.unionByName(t)
    w = Window.partitionBy("level").orderBy(F.desc("rows"), F.col("is_high_risk").asc_nulls_last())
    return both.select("level", F.col("is_high_risk").cast("int"), "rows", F.row_number().over(w).cast("int").alias("rank"))


def fraud_by_label(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Customers, transactions and confirmed fraud per risk label; a null label covers everyone without one.

    ``labels`` has one row per CustomerId. Transactions are counted per customer before
    the join, so a customer with very many of them is one row there.
    """
    per_customer = transactions.groupBy("CustomerId").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("FraudResult") == 1).alias("fraud"))
    labelled = per_customer.join(labels.select("CustomerId", F.col("is_high_risk").cast("int")), "CustomerId", "left")
    known = F.col("CustomerId").isNotNull()
    return labelled.groupBy("is_high_risk").agg(
        F.count_if(known).alias("customers"), F.sum("n").alias("transactions"), F.sum("fraud").alias("fraud_transactions"),
        (F.sum("fraud") / F.sum("n")).alias("fraud_rate"), F.count_if(known & (F.col("fraud") > 0)).alias("customers_with_fraud"))
