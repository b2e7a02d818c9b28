"""Feature preparation on ``pyspark.ml``: assembling, scaling, indexing, encoding, splitting.

Fitted statistics (standard deviations, category counts) are aggregates
computed by Spark; only their small results (one number per feature or per
category) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.functions.expressions import ColumnOrName, col_of, seeded_bucket


def assemble(df: DataFrame, inputs: Sequence[str], output: str = "features",
             handle_invalid: str = "skip") -> DataFrame:
    """Concatenate numeric and vector columns, in order, into one vector column.

    ``handle_invalid="skip"`` drops rows with a missing input; ``"error"`` fails.
    """
    return VectorAssembler(inputCols=list(inputs), outputCol=output,
                           handleInvalid=handle_invalid).transform(df)


def as_array(c: ColumnOrName) -> Column:
    """A vector column as ``array<double>`` (for storage and checks)."""
    return vector_to_array(col_of(c), "float64")


def as_vector(c: ColumnOrName) -> Column:
    """An ``array<double>`` column as a dense ML vector."""
    return array_to_vector(col_of(c))


def standard_scale(df: DataFrame, inputs: Sequence[str], output: str = "scaled",
                   with_mean: bool = False) -> tuple[DataFrame, object]:
    """Divide each feature by its sample standard deviation (0.0 where it is 0).

    Values are not centred unless ``with_mean``.  Returns the scaled table and
    the fitted scaler model.
    """
    assembled = assemble(df, inputs, "_raw", handle_invalid="error")
    model = StandardScaler(inputCol="_raw", outputCol=output, withStd=True, withMean=with_mean).fit(assembled)
    return model.transform(assembled).drop("_raw"), model


def string_index(df: DataFrame, inputs: Sequence[str], outputs: Sequence[str],
                 handle_invalid: str = "keep") -> tuple[DataFrame, object]:
    """Number categories 0, 1, ... by falling frequency, ties alphabetically (binary order).

    With ``handle_invalid="keep"`` a NULL or unseen value gets the number of
    known categories.
    """
    model = StringIndexer(inputCols=list(inputs), outputCols=list(outputs),
                          stringOrderType="frequencyDesc", handleInvalid=handle_invalid).fit(df)
    return model.transform(df), model


def one_hot(df: DataFrame, inputs: Sequence[str], outputs: Sequence[str],
            drop_last: bool = True, handle_invalid: str = "error") -> tuple[DataFrame, object]:
    """Indicator vectors from category numbers; ``drop_last`` leaves the last category all zeros."""
    model = OneHotEncoder(inputCols=list(inputs), outputCols=list(outputs), dropLast=drop_last,
                          handleInvalid=handle_invalid).fit(df)
    return model.transform(df), model


def split_by_key(df: DataFrame, key: ColumnOrName, seed: int, train_share: float,
                 bucket_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Reproducible train/test split by a hash of (seed, row key).

    A row goes to training when its bucket (0..9999) is below
    ``train_share * 10000``.  Unlike ``randomSplit`` it does not depend on
    partitioning, and the parts are disjoint and cover every row.
    """
    bucket = seeded_bucket(seed, key)
    tagged = df.withColumn(bucket_col or "_bucket", bucket)
    b = F.col(bucket_col or "_bucket")
    limit = int(round(train_share * 10000))
    train, test = tagged.filter(b < limit), tagged.filter(b >= limit)
    if bucket_col is None:
        train, test = train.drop("_bucket"), test.drop("_bucket")
    return train, test
