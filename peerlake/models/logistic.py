"""Logistic regression, trained with MLlib and applied as a native column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.sources.scratch import materialize_with, temporary_tables

REGULARIZATION = 1e-3
TOLERANCE = 1e-4


def fit_probability(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit the boolean `label_col` and return its probability as an expression over `feature_cols`.

    Falls back to the smoothed base rate if the training set is empty or has only one class.
    """
    with temporary_tables(train_df.sparkSession):
        train_df, (total, positives) = materialize_with(
            train_df.select(*feature_cols, label_col),
            F.array(F.count("*"), F.count_if(label_col)),
        )
        if positives in (0, total):
            return F.lit((positives + 1) / (total + 2))
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        model = LogisticRegression(regParam=REGULARIZATION, tol=TOLERANCE).fit(
            assembler.transform(train_df).withColumn(
                "label", F.col(label_col).cast("double")
            )
        )
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
