"""Distributions, outlier fences and the cleaning job over a data folder's transactions.

``*_SQL`` constants state the same results in DuckDB SQL over a view named
``transactions``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import distributions as dist
from riskloom.plans.sqltext import NUMERIC, STRINGS, fences_sql, names_sql, numeric_long_sql, outside_sql, value_sql
from riskloom.schema import TRANSACTION_COLUMNS
from riskloom.session import Workspace
from riskloom.sources.tables import read_transactions

OUTLIER_STEPS = ["Amount", "Value"]


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 equal-width bins per numeric column, empty bins included."""
    return dist.histogram(read_transactions(spark, data_dir), NUMERIC)


HISTOGRAM_SQL = f"""
WITH long AS ({numeric_long_sql(NUMERIC)}),
r AS (SELECT column_name,
             CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM long GROUP BY column_name),
b AS (SELECT l.column_name, CAST(least(30, 1 + floor(30 * (l.v - r.lo) / (r.hi - r.lo))) AS INTEGER) AS bin
      FROM long l JOIN r ON l.column_name = r.column_name),
c AS (SELECT column_name, bin, count(*) AS count FROM b GROUP BY column_name, bin),
g AS (SELECT column_name, lo, hi, CAST(unnest(range(1, 31)) AS INTEGER) AS bin FROM r)
SELECT g.column_name, g.bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 30 AS bin_start,
       g.lo + g.bin * (g.hi - g.lo) / 30 AS bin_end, coalesce(c.count, 0) AS count
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.bin = c.bin
"""


def kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density per numeric column on 200 points, in histogram-count units."""
    return dist.kde_curve(read_transactions(spark, data_dir), NUMERIC)


KDE_CURVE_SQL = f"""
WITH long AS ({numeric_long_sql(NUMERIC)}),
r AS (SELECT column_name, count(v) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS s
      FROM long GROUP BY column_name),
g AS (SELECT column_name, lo, hi, s * pow(CAST(n AS DOUBLE), -0.2) AS h, unnest(range(1, 201)) AS point
      FROM r WHERE n >= 2 AND lo < hi),
gx AS (SELECT *, lo + (point - 1) * (hi - lo) / 199 AS x, (hi - lo) / (30.0 * h) AS scale FROM g),
vc AS (SELECT column_name, v, CAST(count(*) AS DOUBLE) AS w FROM long GROUP BY column_name, v)
SELECT gx.column_name, CAST(gx.point AS INTEGER) AS point, gx.x,
       any_value(gx.scale) * sum(vc.w * exp(-0.5 * ((gx.x - vc.v) / gx.h) * ((gx.x - vc.v) / gx.h)))
         / sqrt(2 * pi()) AS density_count
FROM gx JOIN vc ON gx.column_name = vc.column_name
GROUP BY gx.column_name, gx.point, gx.x
"""


def approx_kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density per numeric column from linearly binned values (bounded work per column)."""
    return dist.approx_kde_curve(read_transactions(spark, data_dir), NUMERIC)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full frequency tables of text columns with at most 30 distinct values."""
    return dist.category_counts(read_transactions(spark, data_dir))


def skipped_category_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text columns with more than 30 distinct values, which the frequency tables leave out."""
    return dist.category_frequencies(read_transactions(spark, data_dir))[1]


SKIPPED_CATEGORY_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count FROM transactions HAVING count(DISTINCT {c}) > 30"
    for c in STRINGS)


CATEGORY_COUNTS_SQL = (
    "WITH long AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value FROM transactions" for c in STRINGS)
    + "), counts AS (SELECT column_name, value, count(*) AS count FROM long WHERE value IS NOT NULL "
    "GROUP BY column_name, value), d AS (SELECT column_name FROM counts GROUP BY column_name "
    "HAVING count(*) <= 30) SELECT column_name, value, count FROM counts WHERE column_name IN "
    "(SELECT column_name FROM d)"
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    return dist.correlation_matrix(read_transactions(spark, data_dir), NUMERIC)


def _corr_sql() -> str:
    parts = []
    for a in NUMERIC:
        for b in NUMERIC:
            va, vb = value_sql(a), value_sql(b)
            r = (f"CASE WHEN regr_count({vb}, {va}) < 2 OR regr_sxx({vb}, {va}) * regr_syy({vb}, {va}) = 0 "
                 f"THEN NULL ELSE greatest(-1.0, least(1.0, regr_sxy({vb}, {va}) / "
                 f"sqrt(regr_sxx({vb}, {va}) * regr_syy({vb}, {va})))) END")
            if a == b:
                r = f"CASE WHEN ({r}) IS NULL THEN NULL ELSE 1.0 END"
            parts.append(f"SELECT '{a}' AS column_a, '{b}' AS column_b, {r} AS correlation FROM transactions")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, IQR and 1.5 x IQR fences per numeric column."""
    return dist.iqr_fences(read_transactions(spark, data_dir), NUMERIC)


IQR_FENCES_SQL = f"""
WITH long AS ({numeric_long_sql(NUMERIC)}),
q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM long GROUP BY column_name)
SELECT n.column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM ({names_sql(NUMERIC)}) n LEFT JOIN q ON n.column_name = q.column_name
"""


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles from a quantile sketch (rank error 1e-4 of n) and their fences."""
    return dist.approx_iqr_fences(read_transactions(spark, data_dir), NUMERIC)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whisker ends and outlier count per numeric column."""
    return dist.box_stats(read_transactions(spark, data_dir), NUMERIC)


BOX_STATS_SQL = f"""
WITH long AS ({numeric_long_sql(NUMERIC)}),
q AS (SELECT column_name, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM long GROUP BY column_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.column_name, f.n, f.q1, f.median, f.q3,
       min(CASE WHEN l.v >= f.lf AND l.v <= f.uf THEN l.v END) AS lower_whisker,
       max(CASE WHEN l.v >= f.lf AND l.v <= f.uf THEN l.v END) AS upper_whisker,
       count_if(l.v < f.lf OR l.v > f.uf) AS outlier_count
FROM f JOIN long l ON f.column_name = l.column_name
GROUP BY f.column_name, f.n, f.q1, f.median, f.q3
"""


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with flags for Amount and Value outside their fences."""
    return dist.flag_outliers(read_transactions(spark, data_dir), OUTLIER_STEPS)


FLAG_OUTLIERS_SQL = f"""
SELECT TransactionId, Amount, Value, {outside_sql('Amount', 'fa')} AS amount_outlier,
       {outside_sql('Value', 'fv')} AS value_outlier
FROM transactions, ({fences_sql('Amount', 'transactions')}) fa, ({fences_sql('Value', 'transactions')}) fv
"""


def cleaned_transactions(spark: SparkSession, data_dir: str) -> tuple[str, list[dict]]:
    """Write the cleaned table into the run's workspace once; return its path and the step report."""
    ws = Workspace.of(spark, data_dir)

    def build():
        kept, report = dist.remove_outliers(read_transactions(spark, data_dir), OUTLIER_STEPS)
        path = ws.path("cleaned_transactions")
        kept.select(*TRANSACTION_COLUMNS).write.mode("overwrite").parquet(path)
        return path, report

    return ws.once("clean_transactions", build)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop Amount outliers, then Value outliers (fences from the kept rows); write and return the table."""
    path, _ = cleaned_transactions(spark, data_dir)
    return spark.read.parquet(path)


_STEP1 = f"SELECT t.* FROM transactions t, ({fences_sql('Amount', 'transactions')}) fa WHERE NOT {outside_sql('Amount', 'fa')}"
CLEAN_TRANSACTIONS_SQL = f"""
WITH s1 AS ({_STEP1}), fv AS ({fences_sql('Value', 's1')})
SELECT s1.* FROM s1, fv WHERE NOT {outside_sql('Value', 'fv')}
"""


def outlier_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before, removed and left, and the fences used, for each cleaning step."""
    _, report = cleaned_transactions(spark, data_dir)
    return dist.removal_report_frame(spark, report)


OUTLIER_REMOVAL_REPORT_SQL = f"""
WITH fa AS ({fences_sql('Amount', 'transactions')}),
s1 AS (SELECT t.* FROM transactions t, fa WHERE NOT {outside_sql('Amount', 'fa')}),
fv AS ({fences_sql('Value', 's1')}),
r AS (SELECT 1 AS step, 'Amount' AS column_name, (SELECT count(*) FROM transactions) AS rows_before,
             (SELECT count(*) FROM transactions) - (SELECT count(*) FROM s1) AS rows_removed,
             (SELECT lf FROM fa) AS lower_fence, (SELECT uf FROM fa) AS upper_fence
      UNION ALL
      SELECT 2, 'Value', (SELECT count(*) FROM s1),
             (SELECT count_if({outside_sql('Value', 'fv')}) FROM s1, fv), (SELECT lf FROM fv), (SELECT uf FROM fv))
SELECT CAST(step AS INTEGER) AS step, column_name, rows_before, rows_removed, rows_before - rows_removed AS rows_left,
       CASE WHEN rows_before = 0 THEN NULL ELSE 100.0 * rows_removed / rows_before END AS pct_removed,
       lower_fence, upper_fence FROM r
"""


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distribution and fence results as one long table."""
    return dist.eda_report(read_transactions(spark, data_dir), NUMERIC)
