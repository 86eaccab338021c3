"""Categorical encoding and numeric feature scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellmark.functions.columns import text_columns
from dwellmark.functions.sales import district
from dwellmark.operators.encoding import Labels, one_hot, standardise
from dwellmark.sources.outputs import run_folder, write_table
from dwellmark.sources.schemas import SALE_KEY_COLUMNS
from dwellmark.sources.tables import read_sales

SCALED_COLUMNS = ("area", "floor", "built_year")
# String columns that vary between sales within a complex. All other string columns describe the complex.
CONTRACT_TEXT_COLUMNS = ("filed_on", "deal_type", "broker_location", "year", "month")


def sale_labels(sales: DataFrame) -> Labels:
    """Return the category labels of every string column in the combined train and test sales."""
    string_columns = text_columns(sales)
    contract_columns = [
        name for name in string_columns if name in CONTRACT_TEXT_COLUMNS
    ]
    return Labels.of(
        sales,
        [
            contract_columns,
            [name for name in string_columns if name not in contract_columns],
        ],
    )


def category_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save the label-to-integer mapping of every string column, for later encoding and decoding.

    Labels seen only in test sales are assigned codes after the training labels.
    """
    codes = sale_labels(read_sales(spark, data_dir)).fit_codes()
    return write_table(codes, run_folder(spark, out_dir, "category_codes"))


def scale_and_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise area, floor and build year and one-hot encode the district for linear models.

    Means, standard deviations and the list of districts come from the training sales only.
    """
    sales = read_sales(spark, data_dir).select(
        *SALE_KEY_COLUMNS, *SCALED_COLUMNS, district().alias("district")
    )
    train = sales.where("is_test = 0")
    return one_hot(standardise(sales, train, SCALED_COLUMNS), train, "district").drop(
        *SCALED_COLUMNS, "district"
    )
