"""Sampling and evaluation jobs: first rows, split, folds, stand-in scores and metrics.

Stand-in scores (fixed formulas, no training) make the metric jobs exactly
checkable. ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import metrics as mt
from riskloom.operators import rfm as rf
from riskloom.operators import sampling as sp
from riskloom.operators.features import StandardScaler
from riskloom.plans.segment_jobs import RISK_LABEL_SQL, risk_label
from riskloom.schema import RFM_COLUMNS, TRANSACTION_COLUMNS
from riskloom.sources.tables import read_transactions

TEST_SIZE, SPLIT_SEED, FOLDS = 0.2, 42, 5
VALUE_SCALE = 500000.0


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first transaction by start time (missing last), then transaction id."""
    txn = read_transactions(spark, data_dir)
    return sp.first_row_per_key(txn, "CustomerId", [*sp.nulls_last("TransactionStartTime"), F.col("TransactionId")])


FIRST_ROW_PER_KEY_SQL = (
    "SELECT " + ", ".join(TRANSACTION_COLUMNS) + " FROM (SELECT *, row_number() OVER (PARTITION BY CustomerId "
    "ORDER BY TransactionStartTime ASC NULLS LAST, TransactionId ASC) AS rn FROM transactions "
    "WHERE CustomerId IS NOT NULL) WHERE rn = 1"
)


def split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.stratified_split(risk_label(spark, data_dir), "CustomerId", "is_high_risk", TEST_SIZE, SPLIT_SEED)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customers split 80/20 with exact class quotas and seeded membership."""
    return split_customers(spark, data_dir).select("CustomerId", "is_high_risk", "part")


def _split_sql(labels_cte: str, seed_text: str) -> str:
    return f"""
c AS (SELECT is_high_risk, count(*) AS nc FROM {labels_cte} GROUP BY is_high_risk),
t AS (SELECT sum(nc) AS n, CAST(ceil(0.2 * sum(nc)) AS BIGINT) AS n_test FROM c),
q AS (SELECT c.is_high_risk, (t.n - t.n_test) * c.nc // t.n AS fl, ((t.n - t.n_test) * c.nc) % t.n AS rem,
             t.n - t.n_test AS n_train FROM c, t),
q2 AS (SELECT *, row_number() OVER (ORDER BY rem DESC, is_high_risk) AS rr, n_train - sum(fl) OVER () AS leftover FROM q),
quota AS (SELECT is_high_risk, fl + CASE WHEN rr <= leftover THEN 1 ELSE 0 END AS quota FROM q2),
ranked AS (SELECT l.CustomerId, l.is_high_risk, row_number() OVER (PARTITION BY l.is_high_risk
             ORDER BY md5('{seed_text}' || l.CustomerId), l.CustomerId) - 1 AS r FROM {labels_cte} l),
split AS (SELECT ranked.CustomerId, ranked.is_high_risk, CASE WHEN r < quota THEN 'train' ELSE 'test' END AS part
          FROM ranked JOIN quota ON ranked.is_high_risk = quota.is_high_risk)"""


_SPLIT = f"{RISK_LABEL_SQL.replace(' SELECT * FROM lab', '')}, {_split_sql('lab', '42:')}"
STRATIFIED_SPLIT_SQL = f"{_SPLIT} SELECT * FROM split"


def scale_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, Frequency and Monetary scaled with train-part statistics, applied to both parts."""
    split = split_customers(spark, data_dir)
    scaler = StandardScaler(RFM_COLUMNS).fit(split.where(F.col("part") == "train"))
    return scaler.transform(split).select("CustomerId", "part", *RFM_COLUMNS)


SCALE_TRAIN_TEST_SQL = f"""{_SPLIT},
j AS (SELECT split.CustomerId, split.part, lab.Recency, lab.Frequency, lab.Monetary FROM split JOIN lab ON split.CustomerId = lab.CustomerId),
st AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in RFM_COLUMNS)} FROM j WHERE part = 'train')
SELECT CustomerId, part, {", ".join(f"CASE WHEN st.s_{c} = 0 THEN {c} - st.m_{c} ELSE ({c} - st.m_{c}) / st.s_{c} END AS {c}" for c in RFM_COLUMNS)}
FROM j, st
"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training customers assigned to five class-balanced folds."""
    train = split_customers(spark, data_dir).where(F.col("part") == "train")
    return sp.stratified_folds(train, "CustomerId", "is_high_risk", FOLDS, SPLIT_SEED).select(
        "CustomerId", "is_high_risk", "fold")


STRATIFIED_FOLDS_SQL = f"""{_SPLIT}
SELECT CustomerId, is_high_risk, CAST((row_number() OVER (PARTITION BY is_high_risk
       ORDER BY md5('42:fold:' || CustomerId), CustomerId) - 1) % 5 + 1 AS INTEGER) AS fold
FROM split WHERE part = 'train'
"""


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test customers scored by the stand-in logistic model on frequency and monetary value."""
    split = split_customers(spark, data_dir).where(F.col("part") == "test")
    z = F.lit(2.0) - F.lit(1.2) * F.log(F.lit(1.0) + F.col("Frequency")) - F.lit(0.15) * F.log(F.lit(1.0) + F.col("Monetary"))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return split.select("CustomerId", "is_high_risk", p.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))


PREDICT_HOLDOUT_SQL = f"""{_SPLIT},
s AS (SELECT split.CustomerId, split.is_high_risk,
             1.0 / (1.0 + exp(-(2.0 - 1.2 * ln(1.0 + r.Frequency) - 0.15 * ln(1.0 + r.Monetary)))) AS probability
      FROM split JOIN r ON split.CustomerId = r.CustomerId WHERE split.part = 'test')
SELECT CustomerId, is_high_risk, probability, CAST(probability > 0.5 AS INTEGER) AS prediction FROM s
"""


def _value_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    txn = read_transactions(spark, data_dir).where(F.col("Value").isNotNull())
    s = F.col("Value") / (F.col("Value") + F.lit(VALUE_SCALE))
    return txn.select("FraudResult", "ChannelId", s.alias("score")).withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the stand-in Value score against FraudResult."""
    return mt.classification_metrics(_value_scored(spark, data_dir), "FraudResult", "prediction")


_SCORED = ("SELECT FraudResult, ChannelId, Value / (Value + 500000.0) AS score, "
           "CAST(Value / (Value + 500000.0) > 0.5 AS INTEGER) AS prediction FROM transactions WHERE Value IS NOT NULL")


def _metrics_sql(src: str, by: str = "") -> str:
    g = f"{by}, " if by else ""
    group = f" GROUP BY {by}" if by else ""
    return f"""
SELECT {g}rows, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1_score
FROM (SELECT {g}count(*) AS rows, CASE WHEN count(*) = 0 THEN NULL ELSE count_if(prediction = FraudResult) / count(*) END AS accuracy,
             coalesce(count_if(prediction = 1 AND FraudResult = 1) / nullif(count_if(prediction = 1), 0), 0.0) AS precision,
             coalesce(count_if(prediction = 1 AND FraudResult = 1) / nullif(count_if(FraudResult = 1), 0), 0.0) AS recall
      FROM ({src}){group})"""


CLASSIFICATION_METRICS_SQL = _metrics_sql(_SCORED)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the stand-in Value score against FraudResult."""
    return mt.roc_auc(_value_scored(spark, data_dir), "FraudResult", "score")


def _auc_sql(src: str, by: str = "") -> str:
    part = f"PARTITION BY {by} " if by else ""
    g = f"{by}, " if by else ""
    group = f" GROUP BY {by}" if by else ""
    return f"""
SELECT {g}CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_before + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM (SELECT *, coalesce(sum(neg) OVER ({part}ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before
      FROM (SELECT {g}score, count_if(FraudResult = 1) AS pos, count_if(FraudResult = 0) AS neg FROM ({src}) GROUP BY {g}score)){group}"""


ROC_AUC_SQL = _auc_sql(_SCORED)

# Stand-in models in training order: (name, score expression).
STAND_IN_MODELS = [
    ("value_ratio", "Value / (Value + 500000.0)"),
    ("channel_flag", "CASE WHEN ChannelId = 'ChannelId_1' THEN 0.9 ELSE 0.1 END"),
    ("constant", "0.5"),
]


def _board(spark: SparkSession, data_dir: str) -> DataFrame:
    txn = read_transactions(spark, data_dir).where(F.col("Value").isNotNull())
    scored = None
    for order, (name, expr) in enumerate(STAND_IN_MODELS, start=1):
        s = txn.select(F.lit(name).alias("model"), F.lit(order).alias("train_order"), "FraudResult",
                       F.expr(expr).cast("double").alias("score"))
        scored = s if scored is None else scored.unionByName(s)
    scored = scored.withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    return mt.leaderboard(scored, "FraudResult", "score", "prediction")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five metrics for each of three stand-in models on the same rows."""
    return _board(spark, data_dir)


_BOARD_SRC = " UNION ALL ".join(
    f"SELECT '{n}' AS model, {i} AS train_order, FraudResult, CAST({e} AS DOUBLE) AS score, "
    f"CAST(CAST({e} AS DOUBLE) > 0.5 AS INTEGER) AS prediction FROM transactions WHERE Value IS NOT NULL"
    for i, (n, e) in enumerate(STAND_IN_MODELS, start=1))
MODEL_LEADERBOARD_SQL = f"""
WITH m AS ({_metrics_sql(_BOARD_SRC, "model, train_order")}), a AS ({_auc_sql(_BOARD_SRC, "model, train_order")})
SELECT m.model, CAST(m.train_order AS INTEGER) AS train_order, accuracy, precision, recall, f1_score, roc_auc
FROM m JOIN a ON m.model = a.model
"""


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in model with the highest AUC, the earlier one on ties."""
    return mt.best_model(_board(spark, data_dir))


BEST_MODEL_SQL = (f"SELECT model, train_order, roc_auc FROM ({MODEL_LEADERBOARD_SQL}) WHERE roc_auc IS NOT NULL "
                  f"ORDER BY roc_auc DESC, train_order ASC LIMIT 1")
