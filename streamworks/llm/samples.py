"""Bounded training samples and a small logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamworks.session import ship_package


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """At most ``size`` labelled documents ``(id, text, label)``, chosen by a hash of their id over the whole table.

    Labels that are null or not 0 or 1 are left out. Documents of the same text
    and label count once, so that a large group of copies does not pass for
    evidence; any difference in the text makes a document of its own.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col(label).isin(0, 1)).groupBy(F.col(id_column).alias("id"))
              .agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(size))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").groupBy(F.xxhash64("text"), "label").agg(
        F.min_by(F.struct("id", "text", "label"), "id").alias("row")).select("row.*")


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([ridge] * features.shape[1] + [1e-3])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        chance = logistic(design @ weights)
        slope = design.T @ (labels - chance) - penalty @ weights
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + penalty
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def logistic(values):
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))
