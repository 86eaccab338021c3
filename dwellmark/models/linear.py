"""Linear regression.

Ordinary least squares needs only column means and covariances, which can be merged across groups of rows. A single
aggregation by fold or period can therefore fit any number of models, whereas an estimator would scan once per model.
"""

from __future__ import annotations

import itertools
import operator
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellmark.concurrency import run_concurrently
from dwellmark.errors import DataCheckError
from dwellmark.functions.columns import ident
from dwellmark.functions.numbers import weighted_sum
from dwellmark.sources import files
from dwellmark.staging import stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative singular value cutoff below which the standardised features are treated as exactly collinear.
COLLINEARITY_TOLERANCE = 1e-11
# Limit the number of groups, because each group's moments are collected to the driver.
MAX_PARTS = 200_000


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for least squares. ``products`` is the cross-product matrix of the centred columns."""

    rows: int
    mean: np.ndarray
    products: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        row_count = self.rows + other.rows
        delta = other.mean - self.mean
        return Moments(
            row_count,
            self.mean + delta * other.rows / row_count,
            self.products
            + other.products
            + np.outer(delta, delta) * (self.rows * other.rows / row_count),
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
        )

    def standardised(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, centred L2 norms and correlation matrix of the non-constant features."""
        non_constant = np.flatnonzero(self.lowest[:-1] < self.highest[:-1])
        scale = np.sqrt(self.products[non_constant, non_constant])
        return (
            non_constant,
            scale,
            self.products[np.ix_(non_constant, non_constant)] / np.outer(scale, scale),
        )

    def rmse(self, intercept: float, coefficients: np.ndarray) -> float:
        """Return the RMSE of a linear model on the rows summarised by these moments."""
        residual_weights = np.append(-coefficients, 1.0)
        variance = max(
            residual_weights @ self.products @ residual_weights / self.rows, 0.0
        )
        return float(
            np.sqrt(variance + (residual_weights @ self.mean - intercept) ** 2)
        )


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. It predicts with a column expression, so it supports batch and streaming DataFrames."""

    intercept: float
    coefficients: Mapping[str, float]
    fit_rows: int

    def output(self) -> Column:
        """Return the prediction expression, which is null if any feature is null."""
        return weighted_sum(self.coefficients) + self.intercept

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return df.withColumn("prediction", self.output())

    def rmse(self, moments: Moments) -> float:
        """Return the RMSE on the rows summarised by ``moments``."""
        return moments.rmse(self.intercept, np.array(list(self.coefficients.values())))

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the model to a directory."""
        files.write_record(spark, f"{directory}/linear_model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> LinearModel:
        """Load a saved model from a directory."""
        return cls(**files.read_record(spark, f"{directory}/linear_model.json"))


@dataclass(frozen=True)
class LeastSquares:
    """Ordinary least squares with an intercept. Inputs must be non-null. A constant feature gets coefficient 0."""

    features: Sequence[str]
    label: str = "label"

    def fit(self, df: DataFrame) -> LinearModel:
        """Fit a model on all rows."""
        group_moments = self.moments_by(df.withColumn("_part", F.lit(0)), "_part")
        if not group_moments:
            raise DataCheckError("There are no sales to fit on")
        return self.solve(group_moments[0])

    def moments_by(self, df: DataFrame, group_col: str) -> dict[Any, Moments]:
        """Compute moments grouped by ``group_col``, a low-cardinality column such as a fold number."""
        values = [f"double({ident(name)})" for name in (*self.features, self.label)]
        pairs = [
            f"{x}, {y}" for x, y in itertools.combinations_with_replacement(values, 2)
        ]
        statistics = [
            ("avg", values),
            ("covar_pop", pairs),
            ("min", values),
            ("max", values),
        ]
        agg_exprs = [
            F.expr(f"array({', '.join(f'{func}({arg})' for arg in args)})")
            for func, args in statistics
        ]
        group_rows = (
            df.groupBy(group_col).agg(F.count("*"), *agg_exprs).take(MAX_PARTS + 1)
        )
        moments = {}
        if len(group_rows) > MAX_PARTS:
            raise DataCheckError(
                f"{group_col} has more than {MAX_PARTS} values, too many to fit a model by"
            )
        for key, row_count, mean, covariances, minima, maxima in group_rows:
            upper = np.zeros((len(values), len(values)))
            upper[np.triu_indices(len(values))] = covariances
            products = row_count * (upper + np.triu(upper, 1).T)
            moments[key] = Moments(
                row_count, np.array(mean), products, np.array(minima), np.array(maxima)
            )
        return moments

    def wide_moments(self, df: DataFrame) -> Moments:
        """Compute overall moments with a matrix product per batch, far faster than SQL aggregates on wide data."""
        values_df = df.selectExpr(
            *[f"double({ident(name)})" for name in (*self.features, self.label)]
        )
        fields_ddl = "mean array<double>, products array<array<double>>, lowest array<double>, highest array<double>"
        partials = values_df.mapInArrow(
            _partition_moments, f"rows bigint, {fields_ddl}"
        ).collect()
        if not partials:
            raise DataCheckError("There are no sales to fit on")
        return reduce(
            operator.add,
            [
                Moments(row_count, *map(np.array, stats))
                for row_count, *stats in partials
            ],
        )

    def weighted_moments(
        self, df: DataFrame, weight: str, unweighted: Moments
    ) -> Moments:
        """Compute moments with a positive ``weight`` column, centring on the ``unweighted`` means for precision."""
        centred = [
            F.col(ident(c)) - mean
            for c, mean in zip((*self.features, self.label), unweighted.mean.tolist())
        ]
        terms = [*centred, *[x * y for x in centred for y in centred]]
        total_weight, *sums = df.agg(
            F.sum(weight), *[F.sum(F.col(weight) * term) for term in terms]
        ).first()
        delta, second_moments = np.split(np.array(sums) / total_weight, [len(centred)])
        products = unweighted.rows * (
            second_moments.reshape(len(centred), -1) - np.outer(delta, delta)
        )
        return replace(unweighted, mean=unweighted.mean + delta, products=products)

    def solve(self, moments: Moments) -> LinearModel:
        """Solve the normal equations, on the standardised scale to keep them well conditioned."""
        non_constant, scale, correlations = moments.standardised()
        solution = np.linalg.lstsq(
            correlations,
            moments.products[non_constant, -1] / scale,
            COLLINEARITY_TOLERANCE,
        )[0]
        coefficients = np.zeros(len(self.features))
        coefficients[non_constant] = solution / scale
        intercept = float(moments.mean[-1] - coefficients @ moments.mean[:-1])
        return LinearModel(
            intercept, dict(zip(self.features, coefficients.tolist())), moments.rows
        )


def lasso_coefficients(
    df: DataFrame, numeric_cols: Sequence[str], cat_col: str, penalty: float
) -> dict[str, float]:
    """Fit a lasso regression of ``label`` and return its standardised coefficients. Unselected features get 0.

    ``cat_col`` is one-hot encoded into one sparse indicator per category, named ``<cat_col>_<category>``.
    """
    staged = stage(df.select("label", cat_col, *numeric_cols))
    if not staged.rows:
        raise DataCheckError("There are no sales to fit on")
    indexer = StringIndexer(
        inputCol=cat_col,
        outputCol="index",
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    indexer_model = indexer.fit(staged.frame)
    train_df = staged.frame
    input_cols = list(numeric_cols)
    if indexer_model.labels:
        # The last index represents a null category; dropping it encodes those rows as all zeros.
        indexed = indexer_model.transform(train_df)
        train_df = (
            OneHotEncoder(inputCol="index", outputCol="indicators", dropLast=True)
            .fit(indexed)
            .transform(indexed)
        )
        input_cols.append("indicators")
    assembled = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        train_df
    )

    lasso = LinearRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=True,
        maxIter=2000,
        tol=1e-14,
    )
    model, (variance,) = run_concurrently(
        df.sparkSession,
        lambda: lasso.fit(assembled),
        assembled.select(Summarizer.variance(F.col("features"))).first,
    )
    stddevs = np.sqrt(variance.toArray() * (staged.rows - 1) / staged.rows)
    feature_names = [
        *numeric_cols,
        *[f"{cat_col}_{category}" for category in indexer_model.labels],
    ]
    return dict(zip(feature_names, (model.coefficients.toArray() * stddevs).tolist()))


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in filter(len, batches):
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        mean = values.mean(axis=1)
        centred = values - mean[:, None]
        batch_moments = Moments(
            len(batch),
            mean,
            centred @ centred.T,
            values.min(axis=1),
            values.max(axis=1),
        )
        total = batch_moments if total is None else total + batch_moments
    if total is not None:
        yield pa.record_batch(
            {name: [np.asarray(value).tolist()] for name, value in vars(total).items()}
        )
