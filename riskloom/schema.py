"""Column names and schemas of the transaction data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 columns of a transaction record, in table order.
TRANSACTION_COLUMNS = [
    "TransactionId",
    "BatchId",
    "AccountId",
    "SubscriptionId",
    "CustomerId",
    "CurrencyCode",
    "CountryCode",
    "ProviderId",
    "ProductId",
    "ProductCategory",
    "ChannelId",
    "Amount",
    "Value",
    "TransactionStartTime",
    "PricingStrategy",
    "FraudResult",
]

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("TransactionId", T.StringType()),
        T.StructField("BatchId", T.StringType()),
        T.StructField("AccountId", T.StringType()),
        T.StructField("SubscriptionId", T.StringType()),
        T.StructField("CustomerId", T.StringType()),
        T.StructField("CurrencyCode", T.StringType()),
        T.StructField("CountryCode", T.LongType()),
        T.StructField("ProviderId", T.StringType()),
        T.StructField("ProductId", T.StringType()),
        T.StructField("ProductCategory", T.StringType()),
        T.StructField("ChannelId", T.StringType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Value", T.LongType()),
        T.StructField("TransactionStartTime", T.StringType()),
        T.StructField("PricingStrategy", T.LongType()),
        T.StructField("FraudResult", T.LongType()),
    ]
)

CUSTOMER_KEY = "CustomerId"
TRANSACTION_KEY = "TransactionId"
TIME_COLUMN = "TransactionStartTime"
AMOUNT_COLUMN = "Amount"
TARGET_COLUMN = "FraudResult"
LABEL_COLUMN = "is_high_risk"

# Identifier columns the feature stages drop (CustomerId is kept as the key).
DROPPED_ID_COLUMNS = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "ProviderId", "ProductId"]

# Identifier columns the categorical profile skips.
PROFILE_ID_COLUMNS = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId", "ProductId"]

# Categorical columns replaced by their weight of evidence.
WOE_COLUMNS = ["CurrencyCode", "CountryCode", "ProductCategory", "ChannelId", "PricingStrategy"]

# Categorical columns ranked by information value.
IV_COLUMNS = ["CurrencyCode", "CountryCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId", "PricingStrategy"]

# Per-customer aggregates added to every transaction.
AGGREGATE_COLUMNS = [
    "Total_Transaction_Amount",
    "Average_Transaction_Amount",
    "Transaction_Count",
    "Std_Dev_Transaction_Amount",
]

# Calendar parts taken from the transaction time.
DATE_PART_COLUMNS = ["Transaction_Hour", "Transaction_Day", "Transaction_Month", "Transaction_Year"]

# The 15 model features, in scoring-schema order.
FEATURE_COLUMNS = [
    "CurrencyCode",
    "CountryCode",
    "ProductCategory",
    "ChannelId",
    "Amount",
    "Value",
    "PricingStrategy",
    "Total_Transaction_Amount",
    "Average_Transaction_Amount",
    "Transaction_Count",
    "Std_Dev_Transaction_Amount",
    "Transaction_Hour",
    "Transaction_Day",
    "Transaction_Month",
    "Transaction_Year",
]

RFM_COLUMNS = ["Recency", "Frequency", "Monetary"]


def numeric_columns(schema: T.StructType) -> list[str]:
    """Columns whose type is integral or floating (booleans and times are not)."""
    return [f.name for f in schema.fields if isinstance(f.dataType, T.NumericType)]


def string_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
