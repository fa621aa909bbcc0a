"""What the models share: the default cutoff and the fitting of linear models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2025-03-16 00:00 UTC. By default the models learn only from rows before this second.
CUTOFF_S = 1_742_083_200


def fit_linear(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
) -> Column:
    """Fit on ``examples`` and return the learned weighted sum of the features.

    As a plain expression it scores rows inside generated code, with no model shipped to tasks.
    """
    values = [feature.cast("double") for feature in features]
    vectors = examples.select(array_to_vector(F.array(*values)), label.cast("double"))
    model = estimator.fit(vectors.toDF("features", "label"))
    terms = zip(values, model.coefficients, strict=True)
    return sum(
        (value * float(weight) for value, weight in terms), F.lit(model.intercept)
    )
