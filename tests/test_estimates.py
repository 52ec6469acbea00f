"""Test sketches against exact results and models against held-out data."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, make_df, collect_sorted_rows
from tillhouse.analytics import categories, forecast
from tillhouse.queries import marts
from tillhouse.queries.statements import load_statement


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, test_data, awkward_dir, empty_dir):
    data_dirs = {
        "large": str(test_data / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def make_revenue_series(spark, revenues):
    rows = [
        (date(2026, 1, 1) + timedelta(day), Decimal(revenue))
        for day, revenue in enumerate(revenues)
    ]
    return make_df(spark, "order_date date, revenue decimal(38,8)", rows)


def collect_category_suggestions(spark, *products):
    rows = [(str(product_id), *product) for product_id, product in enumerate(products)]
    products_df = make_df(
        spark, "product_id string, product_name string, category string", rows
    )
    return collect_sorted_rows(categories.suggest_categories(products_df))


def test_forecast_outperforms_mean_baseline(spark, test_data):
    rows = collect_sorted_rows(
        marts.daily_revenue_forecast(spark, str(test_data / "sf0.01"))
    )
    baseline_error = sum(
        abs(float(actual) - baseline) for _, actual, baseline, _ in rows
    )
    forecast_error = sum(
        abs(float(actual) - predicted) for _, actual, _, predicted in rows
    )
    assert len(rows) == 28 and forecast_error < 0.5 * baseline_error


def test_forecast_fits_trend_and_seasonality_without_holdout_leakage(spark):
    actuals = [(500 + day) * [0, 2, 2, 3, 4, 8, 5][day % 7] for day in range(168)]
    rows = collect_sorted_rows(forecast.backtest(make_revenue_series(spark, actuals)))
    assert [row[-1] for row in rows] == pytest.approx(actuals[-28:], rel=0.02)
    assert rows[0][2] == pytest.approx(sum(actuals[:-28]) / 140)

    perturbed_rows = collect_sorted_rows(
        forecast.backtest(make_revenue_series(spark, actuals[:-28] + [10**9] * 28))
    )
    assert [row[2:] for row in perturbed_rows] == [row[2:] for row in rows]


@pytest.mark.parametrize(
    "history",
    [[0] * 28, [5] + [0] * 27, list(range(280, 0, -10)), [5] + [0] * 60_000],
    ids=["nothing", "one day", "falling", "an ancient outlier"],
)
def test_forecast_is_finite_and_non_negative(spark, history):
    rows = collect_sorted_rows(
        forecast.backtest(make_revenue_series(spark, history + [1] * 28))
    )
    assert len(rows) == 28 and all(
        math.isfinite(row[-1]) and row[-1] >= 0 for row in rows
    )


def test_forecast_is_empty_with_insufficient_history(spark):
    assert forecast.backtest(make_revenue_series(spark, [1] * 55)).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_category_model_is_accurate_and_deterministic(
    spark, configure, test_data, scale
):
    result = marts.missing_category_model(spark, str(test_data / scale)).toArrow()
    matches = [
        label == predicted
        for _, label, predicted, _ in collect_sorted_rows(result)
        if label is not None
    ]
    assert sum(matches) / len(matches) > 0.8
    assert all(0 < confidence < 1 for *_, confidence in collect_sorted_rows(result))

    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(
        marts.missing_category_model(spark, str(test_data / scale)), result
    )


def test_product_label_does_not_leak_into_its_prediction(spark):
    other_products = [
        ("red kettle", "Kitchen"),
        ("red spade", "Garden"),
        ("big spade", "Garden"),
    ]
    labels = ["Kitchen", "Garden", "Alone", None]
    predictions = {
        collect_category_suggestions(spark, ("Red", label), *other_products)[0][2:]
        for label in labels
    }
    assert len(predictions) == 1


def test_predicts_most_frequent_category_for_unseen_tokens_and_null_without_labels(
    spark,
):
    assert collect_category_suggestions(
        spark, ("???", None), ("spade", "Garden"), (None, "Toys")
    ) == [
        ("0", None, "Garden", 0.5),
        ("1", "Garden", None, None),
    ]
    assert collect_category_suggestions(spark, ("spade", None)) == [
        ("0", None, None, None)
    ]
