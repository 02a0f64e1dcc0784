"""L2-regularised logistic regression by Newton's method, many fits in one pass over the rows."""

from __future__ import annotations

import json
from typing import NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.row_blocks import Block, HeldRows, SpreadRows


class LinearFit(NamedTuple):
    """A fit to make: its inverse penalty C, and the fold it leaves out (None: uses all rows)."""

    c: float
    left_out: int | None = None


def fit_logistic(rows: SpreadRows | HeldRows, fits: list[LinearFit], max_iter: int = 1000, tolerance: float = 1e-10) -> list[np.ndarray]:
    """Minimise summed log-loss + ||w||^2 / (2 C) for each fit; returns each one's coefficients with the intercept at the end.

    A Newton step that does not lower a fit's objective is halved until it does. Fits stop
    when their step is small against their coefficients.
    """
    left_out = np.array([-1 if f.left_out is None else f.left_out for f in fits])
    total, n_blocks = rows.summed(lambda block: np.array([block.x.shape[1], 1]))
    width = total // n_blocks + 1
    penalty = np.array([[1.0 / f.c] * (width - 1) + [0.0] for f in fits])

    def measured(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        def of_block(block: Block) -> np.ndarray:
            x = np.hstack([block.x, np.ones((len(block.y), 1))])
            used = (block.fold[:, None] != left_out).astype(float)
            margin = x @ at.T
            p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
            loss = (used * (np.logaddexp(0, margin) - block.y[:, None] * margin)).sum(axis=0)
            slope = x.T @ (used * (p - block.y[:, None]))
            curve = np.stack([(x.T * w) @ x for w in (used * p * (1 - p)).T])
            return np.concatenate([loss[:, None], slope.T, curve.reshape(len(at), -1)], axis=1)

        total = rows.summed(of_block)
        loss = total[:, 0] + (penalty * at**2).sum(axis=1) / 2
        return loss, total[:, 1 : width + 1] + penalty * at, total[:, width + 1 :].reshape(-1, width, width)

    best = np.zeros((len(fits), width))
    lowest, slope, curve = measured(best)
    size, done = np.ones(len(fits)), np.zeros(len(fits), bool)
    for _ in range(max_iter):
        # The tiny ridge only matters for a column that never varies in a fit's rows.
        step = np.stack([np.linalg.solve(h + np.diag(penalty_row + 1e-12), g) for h, g, penalty_row in zip(curve, slope, penalty)])
        step *= (size * ~done)[:, None]
        done |= np.abs(step).max(axis=1) <= tolerance * np.maximum(1, np.abs(best).max(axis=1))
        if done.all():
            break
        tried = best - step
        loss, new_slope, new_curve = measured(tried)
        lower = (loss <= lowest + 1e-12 * np.abs(lowest)) & ~done
        best[lower], lowest[lower], slope[lower], curve[lower] = tried[lower], loss[lower], new_slope[lower], new_curve[lower]
        size = np.where(lower, 1.0, size / 2)
    return list(best)


class FittedClassifier(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted classifier that adds ``probability`` to rows with ``features``, both vectors, and can be saved with its pipeline."""

    fitted = Param(Params._dummy(), "fitted", "what was learned, as JSON", TypeConverters.toString)

    @classmethod
    def of(cls, **learned) -> FittedClassifier:
        return cls()._set(fitted=json.dumps(learned))

    @property
    def learned(self) -> dict:
        return json.loads(self.getOrDefault(self.fitted))

    def log_odds(self, features: Column) -> Column:
        """The log-odds of class 1 for an array of features."""
        raise NotImplementedError

    def positive_share(self, features: Column) -> Column:
        """The probability of class 1 for an array of features."""
        return 1 / (1 + F.exp(-self.log_odds(features)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("_p", self.positive_share(vector_to_array("features"))).withColumn("probability", array_to_vector(F.array(1 - F.col("_p"), F.col("_p")))).drop("_p")


class LogisticModel(FittedClassifier):
    """Coefficients and intercept of a logistic regression."""

    def log_odds(self, features: Column) -> Column:
        total = F.lit(float(self.learned["intercept"]))
        for i, w in enumerate(self.learned["coefficients"]):
            total = total + F.lit(float(w)) * features[i]
        return total
