"""The proxy risk label against confirmed fraud."""

from riskloom.operators.segments import fraud_by_label
from riskloom.plans.eda_jobs import clean_transactions
from riskloom.plans.training_jobs import training_data


def test_fraud_by_label_of_made_up_customers(spark):
    transactions = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 0), ("b", 0), ("c", 0), ("d", 1), (None, 1), (None, 0)], "CustomerId string, FraudResult long")
    labels = spark.createDataFrame([("a", 1), ("b", 0), ("c", 0), ("e", 1)], "CustomerId string, is_high_risk int")
    got = {r.is_high_risk: tuple(r)[1:] for r in fraud_by_label(transactions, labels).collect()}
    assert got == {1: (1, 3, 2, 2 / 3, 1), 0: (2, 2, 0, 0.0, 0), None: (1, 3, 2, 2 / 3, 1)}
