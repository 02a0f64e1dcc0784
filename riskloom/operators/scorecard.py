"""Scorecards: ranges of a feature over which the risk only rises or only falls, and points for each of them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.drift import SMALLEST_SHARE, bin_of, cuts_below, upper_cuts, without_rounding_error
from riskloom.operators.features import WoeEncoder, WoeEncoderModel
from riskloom.operators.logistic import LinearFit, fit_logistic
from riskloom.operators.row_blocks import fit_all, row_blocks
from riskloom.session import shared_folder
from riskloom.sources.state import read_params, write_params

START_BINS = 20
ROWS_PER_PARTITION = 100_000
POINTS_TO_HALVE_THE_ODDS = 50
SCORE_AT_BASE_ODDS, BASE_ODDS = 600, 1 / 19  # one high-risk customer to nineteen others


class RiskBin(NamedTuple):
    """A range of a feature up to ``upper`` (None: unbounded), its rows, its bad ones and its part of the information value."""

    upper: float | None
    rows: int
    bad: int
    iv_term: float


def monotone_bins(uppers: list[float | None], rows: list[int], bad: list[int]) -> list[RiskBin]:
    """Merge neighbouring bins so that the information value is the highest possible.

    Every bin holds bad and good rows, and the bad share strictly rises or strictly
    falls from bin to bin. For each run of start bins taken as one bin, the best
    bins up to its end follow from those that end where it starts.
    """
    m, all_bad = len(rows), sum(bad)
    all_good = sum(rows) - all_bad
    if not all_bad or not all_good:
        raise ValueError("scorecard bins need rows of both labels")
    sum_rows, sum_bad = [0], [0]
    for r, b in zip(rows, bad):
        sum_rows.append(sum_rows[-1] + r)
        sum_bad.append(sum_bad[-1] + b)

    def merged(i: int, j: int) -> RiskBin:
        n, b = sum_rows[j] - sum_rows[i], sum_bad[j] - sum_bad[i]
        good, risky = (n - b) / all_good, b / all_bad
        return RiskBin(uppers[j - 1], n, b, (good - risky) * math.log((good + SMALLEST_SHARE) / (risky + SMALLEST_SHARE)))

    best: tuple[float, list[RiskBin]] = (-math.inf, [])
    for direction in (1, -1):
        ending: dict[int, list[tuple[float, list[RiskBin]]]] = {0: [(0.0, [])]}
        for j in range(1, m + 1):
            ending[j] = []
            for i in range(j):
                one = merged(i, j)
                if not 0 < one.bad < one.rows:
                    continue
                # Shares are compared as products of whole numbers, so equal ones are equal.
                fits = [(v, b) for v, b in ending[i] if not b or direction * (one.bad * b[-1].rows - b[-1].bad * one.rows) > 0]
                if fits:
                    value, before = max(fits, key=lambda f: f[0])
                    ending[j].append((value + one.iv_term, [*before, one]))
        best = max([best, *ending[m]], key=lambda f: f[0])
    return best[1]


def risk_bins(customers: DataFrame, features: Sequence[str], label: str) -> dict[str, list[RiskBin]]:
    """The monotone bins of each numeric feature, merged from ranges with about equally many customers."""
    cuts = upper_cuts(customers, features, START_BINS)
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), bin_of(c, cuts[c]).alias("bin")) for c in features])).alias("b")
    counts = customers.select(label, named).groupBy("b.feature", "b.bin").agg(F.count("*").alias("n"), F.sum(label).alias("bad"))
    found = {c: [] for c in features}
    for r in counts.orderBy("bin").collect():  # START_BINS rows per feature at most
        found[r["feature"]].append(r)
    merged = {}
    for c, bins in found.items():
        uppers = [cuts[c][r["bin"]] if r["bin"] < len(cuts[c]) else None for r in bins]
        merged[c] = monotone_bins([*uppers[:-1], None], [r["n"] for r in bins], [r["bad"] for r in bins])
    return merged


class Scorecard:
    """Points for each range or category of every feature; a customer's score is their sum and the base.

    ``cuts`` holds the upper ends of each numeric feature's ranges but the last, ``woe`` the weight of
    evidence of every bin, and ``slopes`` what one unit of it adds to the log-odds of high risk.
    """

    def __init__(self, cuts: dict[str, list[float]], woe: WoeEncoderModel, slopes: dict[str, float], intercept: float):
        self.cuts, self.woe, self.slopes, self.intercept = cuts, woe, slopes, intercept
        self.per_log_odds = -POINTS_TO_HALVE_THE_ODDS / math.log(2)
        self.base = SCORE_AT_BASE_ODDS + self.per_log_odds * (intercept - math.log(BASE_ODDS))

    @staticmethod
    def _binned(customers: DataFrame, cuts: dict[str, list[float]], features: Sequence[str]) -> DataFrame:
        # Rounded in a step of their own: each value is compared with many cuts.
        rounded = customers.withColumns({c: without_rounding_error(F.col(c).cast("double")) for c in cuts})
        return rounded.withColumns({c: (cuts_below(F.col(c), cuts[c]) if c in cuts else F.col(c)).cast("string") for c in features})

    @classmethod
    def fit(cls, customers: DataFrame, numeric: Sequence[str], categories: Sequence[str], key: str, label: str) -> Scorecard:
        """Find the bins, their weights of evidence, and a logistic regression on those."""
        features = [*numeric, *categories]
        cuts = {c: [b.upper for b in bins[:-1]] for c, bins in risk_bins(customers, numeric, label).items()}
        binned = cls._binned(customers, cuts, features)
        shared_folder(customers.sparkSession)  # where checkpoints go
        # Every feature is encoded from this small table, which would otherwise be counted anew for each of them.
        woe = WoeEncoderModel(WoeEncoder(features, label).fit(binned).table.checkpoint(eager=True), features)
        rows = VectorAssembler(inputCols=features, outputCol="features").transform(woe.transform(binned))
        parts = max(1, -(-customers.count() // ROWS_PER_PARTITION))
        rows = rows.select(key, "features", F.col(label).alias("label"), F.lit(0).alias("fold")).repartition(parts, key).sortWithinPartitions(key)
        blocks = row_blocks(rows)
        w = fit_all(blocks, [LinearFit(1.0)], fit_logistic)[0]
        blocks.unpersist()
        return cls(cuts, woe, dict(zip(features, w[:-1].tolist())), float(w[-1]))

    def points(self) -> DataFrame:
        """A row per feature and bin, and the row ``base`` with the constant part of the score.

        ``lower`` (exclusive) and ``upper`` (inclusive) bound a range and are null where it is open.
        """
        spark = self.woe.table.sparkSession
        ends = [(c, str(i), *pair) for c, cut in self.cuts.items() for i, pair in enumerate(zip([None, *cut], [*cut, None]))]
        ranges = spark.createDataFrame(ends, "column_name string, value string, lower double, upper double")
        slopes = spark.createDataFrame([(c, w, c in self.cuts) for c, w in self.slopes.items()], "column_name string, slope double, is_range boolean")
        rows = self.woe.table.join(F.broadcast(slopes), "column_name").join(F.broadcast(ranges), ["column_name", "value"], "left")
        rows = rows.select(F.col("column_name").alias("feature"), "lower", "upper", F.when(~F.col("is_range"), F.col("value")).alias("category"),
                           "woe", (F.col("woe") * F.col("slope") * self.per_log_odds).alias("points"))
        return rows.union(spark.createDataFrame([("base", None, None, None, None, self.base)], rows.schema))

    def score(self, customers: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns, score and probability of high risk. A category unseen in training gets 0 points."""
        features = list(self.slopes)
        known = customers.select(*[F.col(c).alias(f"_kept_{c}") for c in keep], *features)  # a feature can be kept as it is, too
        encoded = self.woe.transform(self._binned(known, self.cuts, features))
        log_odds: Column = sum((F.lit(w) * F.col(c) for c, w in self.slopes.items()), F.lit(self.intercept))
        rows = encoded.select(*[F.col(f"_kept_{c}").alias(c) for c in keep], log_odds.alias("_log_odds"))
        return rows.select(*keep, (self.base + self.per_log_odds * (F.col("_log_odds") - self.intercept)).alias("score"),
                           (1 / (1 + F.exp(-F.col("_log_odds")))).alias("probability"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.woe.save(f"{path}/woe")
        write_params(spark, {"cuts": self.cuts, "slopes": self.slopes, "intercept": self.intercept}, f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        p = read_params(spark, f"{path}/params")
        return cls(p["cuts"], WoeEncoderModel.load(spark, f"{path}/woe"), p["slopes"], p["intercept"])
