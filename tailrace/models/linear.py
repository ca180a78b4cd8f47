"""Linear models fitted with Spark and returned as column expressions, so scoring uses codegen."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit


def _weighted_sum(
    feature_columns: Sequence[str], weights: np.ndarray, intercept: float
) -> Column:
    terms = [
        col(name) * weight for name, weight in zip(feature_columns, weights.tolist())
    ]
    return sum(terms, lit(float(intercept)))


def fit_least_squares(
    df: DataFrame,
    feature_columns: Sequence[str],
    label: Column,
    l2_penalty: float = 1e-5,
) -> Column:
    """Regress `label` on non-null feature columns. The prediction is 0 if `df` is empty.

    A single aggregation yields the normal equations, so nothing is cached and no vector is built.
    The small `l2_penalty` keeps the equations solvable when a column is constant.
    """
    names = [f"x{index}" for index in range(len(feature_columns) + 2)]
    terms = df.select(lit(1.0), *feature_columns, label).toDF(*names)
    row_idx, col_idx = np.triu_indices(len(names))
    sum_exprs = [
        f"coalesce(sum({names[i]} * {names[j]}), 0D)" for i, j in zip(row_idx, col_idx)
    ]
    moments = np.zeros((len(names), len(names)))
    moments[row_idx, col_idx] = moments[col_idx, row_idx] = terms.selectExpr(
        *sum_exprs
    ).first()
    moments /= max(moments[0, 0], 1)
    weights = np.linalg.solve(
        moments[:-1, :-1] + l2_penalty * np.eye(len(names) - 1), moments[:-1, -1]
    )
    return _weighted_sum(feature_columns, weights[1:], weights[0])


def fit_logistic_regression(
    df: DataFrame, feature_columns: Sequence[str], label_column: str
) -> Column:
    """Fit the probability of a boolean label. With only one class, return the smoothed base rate."""
    num_examples, num_positives = df.agg(count("*"), count_if(label_column)).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    train_df = df.select(
        array_to_vector(array(*feature_columns)).alias("features"),
        col(label_column).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df)
    return 1 / (
        1
        + exp(
            -_weighted_sum(
                feature_columns, model.coefficients.toArray(), model.intercept
            )
        )
    )
