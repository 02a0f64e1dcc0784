"""The fitted chain that turns transaction rows into the 15 model features.

Order: customer aggregates (by the raw CustomerId) -> date parts -> drop ids
-> mode imputation (CustomerId included, target excluded) -> weight of
evidence against the target -> standard scaling of all 15 features.

Fitting materialises the customer table once and turns every other fitted
quantity (modes, WoE maps, means, deviations) into literals, so applying the
stages to new rows is one join and one projection, with no refitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.features import (
    CustomerAggregates,
    CustomerAggregatesModel,
    DateParts,
    DropColumns,
    ModeImputer,
    ModeImputerModel,
    StandardScaler,
    StandardScalerModel,
    WoeEncoder,
    WoeEncoderModel,
)
from riskloom.schema import DATE_PART_COLUMNS, FEATURE_COLUMNS, WOE_COLUMNS
from riskloom.sources.state import write_params

IMPUTED_COLUMNS = ["CustomerId", *WOE_COLUMNS, "Amount", "Value", *DATE_PART_COLUMNS]


class FeatureStages:
    """Fitted feature stages; ``transform`` gives CustomerId and the 15 features as DOUBLE."""

    def __init__(self, aggregates: CustomerAggregatesModel, imputer: ModeImputerModel, woe: WoeEncoderModel,
                 scaler: StandardScalerModel, time_col: str = "TransactionStartTime"):
        self.aggregates, self.imputer, self.woe, self.scaler = aggregates, imputer, woe, scaler
        self.time_col = time_col

    @staticmethod
    def _prepare(df: DataFrame, time_col: str) -> DataFrame:
        return DropColumns().transform(DateParts(time_col).transform(df))

    @classmethod
    def fit(cls, df: DataFrame, target: str = "FraudResult", save_to: str | None = None,
            time_col: str = "TransactionStartTime") -> "FeatureStages":
        """Fit on ``df`` (raw transaction columns plus the target).

        With ``save_to``, each stage is written there as soon as it is fitted and
        the customer table is read back from storage, so later steps reuse it
        instead of recomputing the aggregate.
        """
        spark = df.sparkSession
        aggregates = CustomerAggregates().fit(df)
        if save_to:
            aggregates.save(f"{save_to}/aggregates")
            aggregates = CustomerAggregatesModel.load(spark, f"{save_to}/aggregates")
        # Modes and WoE only read columns the aggregates do not touch, so they are
        # fitted on the rows before the customer join.
        pre = cls._prepare(df, time_col)
        imputer = ModeImputer([c for c in IMPUTED_COLUMNS if c in pre.columns]).fit(pre)
        woe = WoeEncoder(WOE_COLUMNS, target).fit(imputer.transform(pre))
        if save_to:
            imputer.save(f"{save_to}/imputer", spark)
            woe.save(f"{save_to}/woe")
            woe = WoeEncoderModel.load(spark, f"{save_to}/woe")
        encoded = woe.transform(imputer.transform(cls._prepare(aggregates.transform(df), time_col)))
        scaler = StandardScaler([c for c in FEATURE_COLUMNS if c in encoded.columns]).fit(encoded)
        stages = cls(aggregates, imputer, woe, scaler, time_col)
        if save_to:
            scaler.save(f"{save_to}/scaler", spark)
            write_params(spark, {"time_col": time_col}, f"{save_to}/params")
        return stages

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """CustomerId (after filling), the 15 scaled features and the ``keep`` columns, one row per input row."""
        x = self.scaler.transform(self.woe.transform(self.filled(df)))
        present = [c for c in FEATURE_COLUMNS if c in x.columns]
        return x.select("CustomerId", *[F.col(c).cast("double").alias(c) for c in present], *keep)

    def filled(self, df: DataFrame) -> DataFrame:
        """The rows after filling, before encoding and scaling."""
        return self.imputer.transform(self._prepare(self.aggregates.transform(df), self.time_col))

    def save(self, spark: SparkSession, path: str) -> None:
        self.aggregates.save(f"{path}/aggregates")
        self.imputer.save(f"{path}/imputer", spark)
        self.woe.save(f"{path}/woe")
        self.scaler.save(f"{path}/scaler", spark)
        write_params(spark, {"time_col": self.time_col}, f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureStages":
        from riskloom.sources.state import read_params

        params = read_params(spark, f"{path}/params")
        return cls(
            CustomerAggregatesModel.load(spark, f"{path}/aggregates"),
            ModeImputerModel.load(spark, f"{path}/imputer"),
            WoeEncoderModel.load(spark, f"{path}/woe"),
            StandardScalerModel.load(spark, f"{path}/scaler"),
            params["time_col"],
        )
