"""Test job side outputs, error bounds of approximate statistics, and the CLI."""

import bisect
import codecs
from collections import Counter, defaultdict

import pytest

from dwellmark.catalogue import JOBS
from dwellmark.cli import main
from dwellmark.errors import DataCheckError
from dwellmark.operators.sketches import estimate_distinct
from dwellmark.sources.schemas import TABLES
from tests.support import (
    read_csv_rows,
    read_input_rows,
    read_json_record,
    make_sale,
    write_input,
)


def test_missing_data_report_is_single_ranked_csv_with_bom(spark, small_data, tmp_path):
    report = JOBS["missing_data_report"](spark, small_data, str(tmp_path))
    (path,) = tmp_path.rglob("*.csv")
    assert path.read_bytes().startswith(codecs.BOM_UTF8 + b"column_name,")
    assert [int(row["report_rank"]) for row in read_csv_rows(tmp_path)] == list(
        range(1, report.count() + 1)
    )


def test_rejected_sales_are_written_with_all_columns_partitioned_by_reason(
    spark, awkward_data, tmp_path
):
    reason_counts = Counter(
        row.reason
        for row in JOBS["geocode_rejects"](spark, awkward_data, str(tmp_path)).collect()
    )
    assert reason_counts.keys() == {"failed", "deferred", "no_address"}
    for reason, count in reason_counts.items():
        rows = read_csv_rows(tmp_path / f"geocode_rejects/run-000001/reason={reason}")
        assert (len(rows), list(rows[0])) == (
            count,
            [*TABLES["deals_train"], "is_test", "full_address"],
        )


def test_missing_district_fails_coverage_check(spark, tmp_path):
    write_input(tmp_path, "deals_train", [make_sale(1)])
    data_dir = write_input(tmp_path, "deals_test", [])
    with pytest.raises(DataCheckError, match="없는구"):
        JOBS["district_list_coverage"](
            spark, data_dir, data_dir, listed=["강남구", "없는구"], strict=True
        )
    assert read_json_record(tmp_path, "check.json") == {
        "check": "failed",
        "absent": "없는구",
    }


def test_screened_sales_drop_sparse_columns_and_replace_placeholders_with_null(
    spark, small_data
):
    retained_columns = [
        row.column_name
        for row in JOBS["sparse_column_screen"](spark, small_data, 0.99).collect()
        if row.kept
    ]
    sales = JOBS["screened_sales"](spark, small_data, 0.99)
    assert sales.columns == ["row_id", *retained_columns, "is_test"]
    raw_deal_types = [
        row["deal_type"]
        for name in ("deals_train", "deals_test")
        for row in read_input_rows(small_data, name)
    ]
    assert [row.deal_type for row in sales.collect()] == [
        None if value == "-" else value for value in raw_deal_types
    ]


def rank_error(values, estimate, quantile):
    """Return the distance between the estimate's rank and the target rank. The estimate must be in ``values``."""
    sorted_values = sorted(values)
    target_rank = quantile * len(values)
    min_rank = bisect.bisect_left(sorted_values, estimate) + 1
    max_rank = bisect.bisect_right(sorted_values, estimate)
    assert min_rank <= max_rank
    return max(min_rank - target_rank, target_rank - max_rank, 0)


@pytest.fixture(scope="module")
def train_values(medium_data):
    rows = read_input_rows(medium_data, "deals_train")
    return {
        name: [row[name] for row in rows if row[name] is not None] for name in rows[0]
    }


def test_approx_percentiles_are_within_rank_error_bound(
    spark, medium_data, train_values
):
    estimates = JOBS["approx_percentiles"](spark, medium_data).collect()
    assert len(estimates) == 22 * 6
    for name, percentile, value_count, estimate in estimates:
        assert value_count == len(train_values[name])
        if value_count:
            assert (
                rank_error(train_values[name], estimate, percentile / 100)
                <= 0.001 * value_count + 1
            )
        else:
            assert estimate is None


def test_approx_fences_report_exact_outlier_counts(spark, medium_data, train_values):
    for row in JOBS["approx_outlier_fences"](spark, medium_data).collect():
        values, margin = train_values[row.column_name], 1.5 * (row.q3 - row.q1)
        assert (
            max(rank_error(values, row.q1, 0.25), rank_error(values, row.q3, 0.75))
            <= 0.001 * len(values) + 1
        )
        assert (row.sale_count, row.lower_bound, row.upper_bound) == (
            len(values),
            row.q1 - margin,
            row.q3 + margin,
        )
        assert row.below_count == sum(value < row.lower_bound for value in values)
        assert row.above_count == sum(value > row.upper_bound for value in values)


def test_approx_medians_are_within_rank_error_bound(spark, medium_data, train_values):
    prices = defaultdict(list)
    for region, month, price in zip(
        train_values["region"], train_values["contract_ym"], train_values["target"]
    ):
        for district in region.split()[1:2]:
            prices[month // 100, district].append(price)
    estimates = JOBS["approx_district_median_price"](spark, medium_data).collect()
    assert {row[:2]: row.sale_count for row in estimates} == {
        group: len(values) for group, values in prices.items()
    }
    assert all(
        rank_error(prices[row[:2]], row.median_estimate, 0.5)
        <= 0.005 * row.sale_count + 1
        for row in estimates
    )


def test_approx_distinct_counts(spark, awkward_data):
    rows = read_input_rows(awkward_data, "deals_train") + read_input_rows(
        awkward_data, "deals_test"
    )
    estimates = JOBS["approx_distinct_counts"](spark, awkward_data).collect()
    assert len(estimates) == 30
    for name, value_count, estimate in estimates:
        values = [row[name] for row in rows if row[name] is not None]
        assert (value_count, estimate) == (len(values), len(set(values)))


def test_duplicate_rows_do_not_change_distinct_estimate(spark):
    base_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "string(id) AS many", "string(NULL) AS none"
    )
    duplicated_df = base_df.union(base_df).repartition(3)
    baseline, with_duplicates = (
        estimate_distinct(df, base_df.columns).collect()
        for df in (base_df, duplicated_df)
    )
    assert [row.distinct_estimate for row in baseline] == [
        pytest.approx(100_000, rel=0.05),
        0,
    ]
    assert [row.distinct_estimate for row in baseline] == [
        row.distinct_estimate for row in with_duplicates
    ]


def test_cli_lists_and_describes_every_job(capsys):
    assert main(["list"]) == 0
    job_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert job_names == list(JOBS)
    assert all(main(["describe", name]) == 0 for name in JOBS)


def test_cli_runs_job_with_options(spark, small_data, tmp_path, capsys):
    assert (
        main(
            [
                "run",
                "deal_preview",
                "--input",
                small_data,
                "--set",
                "rows=2",
                "--save",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4
    assert main(["run", "deal_preview", "--input", str(tmp_path)]) == 1
    assert "deals_train is missing" in capsys.readouterr().err


def test_cli_validates_prediction_file(spark, tmp_path):
    data_dir = write_input(
        tmp_path,
        "submission_template",
        [{"row_id": 1, "target": 0}, {"row_id": 2, "target": 0}],
    )
    for name, text, exit_code in [
        ("good.csv", "row_id,target\n1,5\n2,6\n", 0),
        ("bad.csv", "row_id,target\n1,5\n", 1),
    ]:
        (tmp_path / name).write_text(text)
        assert main(["check", str(tmp_path / name), "--input", data_dir]) == exit_code
