"""Drift, explanations, validation, segment moves, saved models and retraining, over the smallest data folder."""

import collections
import math

import pytest
from pyspark.sql import functions as F
from riskloom.plans import monitoring_jobs, training_jobs


def test_feature_drift_has_all_features(spark, sf001):
    rows = monitoring_jobs.feature_drift(spark, sf001).collect()
    assert sorted(r.feature for r in rows) == sorted(monitoring_jobs.FEATURE_COLUMNS) and all(r.psi >= 0 for r in rows)


def test_contributions_add_up_to_the_score(spark, sf001):
    rows = monitoring_jobs.explain_risk_scores(spark, sf001).collect()
    per_customer = collections.defaultdict(dict)
    for r in rows:
        per_customer[r.CustomerId, r.risk_probability][r.term] = r.contribution
    assert len(per_customer) == training_jobs.assemble_training_set(spark, sf001).count()
    for (_, p), terms in per_customer.items():
        assert len(terms) == 16 and sum(terms.values()) == pytest.approx(math.log(p / (1 - p)), abs=1e-6)
    train = {r.CustomerId for r in training_jobs.training_data(spark, sf001).train.select("CustomerId").collect()}
    for term in monitoring_jobs.FEATURE_COLUMNS:
        assert sum(t[term] for (c, _), t in per_customer.items() if c in train) == pytest.approx(0, abs=1e-6)


def test_validation_slices_cover_the_test_customers(spark, sf001):
    board = {r.model: r for r in training_jobs.train_models(spark, sf001).collect()}
    best = next(r for r in board.values() if r.is_best)
    n = training_jobs.training_data(spark, sf001).test.count()
    sections = collections.defaultdict(list)
    for r in monitoring_jobs.validation_report(spark, sf001).collect():
        sections[r.section].append(r)
    assert set(sections) == {"calibration", "segment", "month"}
    for slices in sections.values():
        assert sum(r.customers for r in slices) == n
        assert sum(r.customers * r.accuracy for r in slices) / n == pytest.approx(best.accuracy)
    assert all(float(r.slice) <= r.mean_probability <= float(r.slice) + 0.1 for r in sections["calibration"])
    assert {r.high_risk_share for r in sections["segment"] if r.slice == "High Risk"} <= {1.0}


def test_every_customer_moves_once(spark, sf001):
    rows = monitoring_jobs.segment_migration(spark, sf001).collect()
    cleaned = monitoring_jobs.clean_transactions(spark, sf001).where("CustomerId is not null and TransactionStartTime is not null")
    later = F.col("TransactionStartTime") >= "2025-04"
    count = lambda df: df.select("CustomerId").distinct().count()
    assert sum(r.customers for r in rows) == count(cleaned)
    assert sum(r.customers for r in rows if r.segment_before is not None) == count(cleaned.where(~later))
    assert sum(r.customers for r in rows if r.segment_after is not None) == count(cleaned.where(later))
