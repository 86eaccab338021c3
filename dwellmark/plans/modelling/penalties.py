"""Tuning of the Lasso regularisation penalty."""

from __future__ import annotations

import itertools
import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dwellmark.errors import DataCheckError
from dwellmark.models.lasso import lasso_path, validation_rmse, with_indicators
from dwellmark.models.linear import LeastSquares, Moments
from dwellmark.plans.modelling.linear import LASSO_NUMERIC_FEATURES, lasso_sales
from dwellmark.sources import files
from dwellmark.sources.outputs import run_folder
from dwellmark.sources.tables import create_small_table

# Log-spaced grid from 1 down to 0.0001, with four steps per power of ten.
PENALTIES = tuple(10 ** (-step / 4) for step in range(17))
PATH_COLUMNS = {
    "step": "int",
    "feature": "string",
    "penalty": "double",
    "coefficient": "double",
    "selected": "boolean",
    "mean_rmse": "double",
    "is_best": "boolean",
}


def lasso_penalty_path(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    penalties: Sequence[float] = PENALTIES,
    folds: int = 5,
) -> DataFrame:
    """Compute the Lasso regularisation path and select the best penalty by time series cross-validation.

    Returns one row per penalty and feature, with the standardised coefficient fitted on all sales and the penalty's
    mean RMSE over the expanding-window folds. Ties go to the first penalty. Sales are aggregated into moments per month
    and district in a single scan. If they cover only one month there are no folds, so no penalty is scored or selected.
    """
    sales = lasso_sales(spark, data_dir).withColumn(
        "part", F.struct("contract_ym", "district")
    )
    group_moments = LeastSquares(LASSO_NUMERIC_FEATURES).moments_by(sales, "part")
    if not group_moments:
        raise DataCheckError("There are no sales to fit on")
    districts = sorted({district for _, district in group_moments} - {None})
    features = [
        *LASSO_NUMERIC_FEATURES,
        *[f"district_{district}" for district in districts],
    ]

    block_moments = _time_blocks(group_moments, districts, folds + 1)
    *train_moments, total_moments = itertools.accumulate(block_moments)
    fold_rmse = [
        validation_rmse(train, valid, penalties)
        for train, valid in zip(train_moments, block_moments[1:])
    ]
    mean_rmse = (
        np.mean(fold_rmse, axis=0).tolist() if fold_rmse else [None] * len(penalties)
    )
    best_step = mean_rmse.index(min(mean_rmse)) if fold_rmse else None

    rows = [
        (
            step,
            feature,
            float(penalties[step]),
            coefficient,
            coefficient != 0,
            mean_rmse[step],
            step == best_step,
        )
        for step, coefficients in enumerate(
            lasso_path(total_moments, penalties).tolist()
        )
        for feature, coefficient in zip(features, coefficients)
    ]
    scores = {
        "penalties": penalties,
        "fold_rmse": fold_rmse,
        "chosen_penalty": None if best_step is None else penalties[best_step],
        "kept_features": [
            feature
            for _, feature, _, _, selected, _, is_best in rows
            if selected and is_best
        ],
    }
    files.write_record(
        spark, f"{run_folder(spark, out_dir, 'lasso_penalty_path')}/scores.json", scores
    )
    return create_small_table(spark, rows, PATH_COLUMNS)


def _time_blocks(
    group_moments: Mapping[Row, Moments], districts: Sequence[str], num_blocks: int
) -> list[Moments]:
    """Sum moments, with district indicators, into up to ``num_blocks`` near-equal month ranges, longest first."""
    spans = np.array_split(sorted({month for month, _ in group_moments}), num_blocks)
    block_by_month = {
        month: block for block, months in enumerate(spans) for month in months.tolist()
    }
    moments_by_block_and_district = defaultdict(lambda: defaultdict(list))
    for month, district in sorted(group_moments, key=repr):
        moments_by_block_and_district[block_by_month[month]][district].append(
            group_moments[month, district]
        )
    block_moments = []
    for _, by_district in sorted(moments_by_block_and_district.items()):
        encoded_moments = (
            with_indicators(reduce(operator.add, moments), name, districts)
            for name, moments in by_district.items()
        )
        block_moments.append(reduce(operator.add, encoded_moments))
    return block_moments
