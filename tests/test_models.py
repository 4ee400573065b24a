"""Tests for ML models: holdout accuracy, absence of data leakage, and exact top-k search."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_table_df,
    collect_sorted_rows,
    create_df_from_columns,
)
from tillstone.functions.dates import shift_month
from tillstone.functions.parsing import parse_date, as_money
from tillstone.models import demand, elasticity, factor_search, repurchase, segments
from tillstone.operators.demand import BY_PRODUCT, Holdout, aggregate_monthly_totals
from tillstone.operators.lines import (
    get_first_purchases,
    get_purchases,
    get_sale_lines,
    filter_by_status,
)
from tillstone.plans.learning import jobs
from tillstone.sources.store import TableStore
from tillstone.sources.tables import read_sales, read_table

NEW_YEAR = date(2026, 1, 1)


@pytest.fixture(params=["samples", "untidy"])
def shop(request, samples, untidy_shop) -> str:
    return untidy_shop if request.param == "untidy" else str(samples / "sf0.1")


def test_demand_model_is_no_worse_than_baseline(spark, shop, tmp_path):
    totals = collect_sorted_rows(
        aggregate_monthly_totals(get_sale_lines(read_sales(spark, shop)), BY_PRODUCT)
    )
    units_sold = defaultdict(
        float, {(product, month): float(units) for product, month, units in totals}
    )
    known_products = {
        product for product, month, _ in totals if month < date(2025, 11, 1)
    }
    expected = [
        (
            product,
            month,
            units_sold[product, month],
            sum(units_sold[product, shift_month(month, -lag)] for lag in (1, 2, 3)) / 3,
        )
        for product in known_products
        for month in (date(2026, 1, 1), date(2026, 2, 1), date(2026, 3, 1))
    ]

    result_df = jobs.learned_demand_forecast(spark, shop, output=str(tmp_path))
    assert_rows_equal(result_df.drop("forecast"), expected)
    actual, baseline, forecast = np.array(
        collect_sorted_rows(result_df, "actual", "baseline", "forecast")
    ).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    mean_abs_errors = float(abs(actual - forecast).mean()), float(
        abs(actual - baseline).mean()
    )
    assert_rows_equal(
        TableStore(spark, str(tmp_path)).read("learned_forecasts_quality"),
        [(len(actual), *mean_abs_errors)],
    )
    assert len(actual) < 500 or mean_abs_errors[0] <= mean_abs_errors[1]


def test_demand_model_is_robust_to_outlier_month(spark):
    rng = np.random.default_rng(0)
    months = [shift_month(NEW_YEAR, offset) for offset in range(-40, 3)]
    units = rng.poisson(rng.pareto(1, size=(200, 1)) * 5, size=(200, len(months)))
    units[:, 15] *= 30
    totals_df = create_df_from_columns(
        spark,
        product_id=np.repeat(range(200), len(months)),
        month=months * 200,
        actual=units.ravel(),
    )
    metrics = demand.evaluate_forecasts(
        demand.forecast_with_regression(totals_df, Holdout())
    ).first()
    assert metrics.model_mae <= metrics.baseline_mae


def test_demand_forecast_has_no_leakage_from_target_or_later_months(spark, untidy_shop):
    totals_df = aggregate_monthly_totals(
        get_sale_lines(read_sales(spark, untidy_shop)), BY_PRODUCT
    )
    is_february_or_later = F.col("month") >= date(2026, 2, 1)
    inflated_df = totals_df.withColumn(
        "actual", F.when(is_february_or_later, Decimal(500)).otherwise(totals_df.actual)
    )

    def forecast_through_february(monthly_df):
        forecasts_df = demand.forecast_with_regression(monthly_df, Holdout())
        return forecasts_df.where("month <= '2026-02-01'").select(
            "product_id", "month", "forecast"
        )

    assert_rows_equal(
        forecast_through_february(inflated_df),
        collect_sorted_rows(forecast_through_february(totals_df)),
    )


def test_factor_recommendations_exclude_past_purchases_with_hit_rate_comparable_to_best_sellers(
    spark, shop, tmp_path
):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for customer, product, month in collect_sorted_rows(
        get_first_purchases(read_sales(spark, shop))
    ):
        (train_purchases if month < NEW_YEAR else holdout_purchases)[customer].add(
            product
        )
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    result_df = jobs.latent_factor_recommendations(spark, shop, output=str(tmp_path))
    for customer, rank, product, score in collect_sorted_rows(result_df):
        assert (
            rank == len(recommendations[customer]) + 1
            and product in buyer_counts
            and product not in train_purchases[customer]
        )
        assert np.isfinite(score) and all(
            score <= previous_score for _, previous_score in recommendations[customer]
        )
        recommendations[customer].append((product, score))
    assert all(
        len(recommendations[customer]) == min(5, len(buyer_counts) - len(purchased))
        for customer, purchased in train_purchases.items()
    )

    eval_customers = [
        customer
        for customer in train_purchases
        if holdout_purchases[customer] & buyer_counts.keys()
    ]
    model_hits = sum(
        any(
            product in holdout_purchases[customer]
            for product, _ in recommendations[customer]
        )
        for customer in eval_customers
    )
    baseline_hits = sum(
        bool(
            holdout_purchases[customer]
            & set(
                [
                    product
                    for product in best_sellers
                    if product not in train_purchases[customer]
                ][:5]
            )
        )
        for customer in eval_customers
    )
    metrics_df = (
        TableStore(spark, str(tmp_path))
        .read("factor_recommendations_quality")
        .drop("hit_rate")
    )
    assert_rows_equal(
        metrics_df,
        [
            ("factors", len(eval_customers), model_hits),
            ("most_bought", len(eval_customers), baseline_hits),
        ],
    )
    assert len(eval_customers) < 1000 or model_hits >= 0.5 * baseline_hits


def test_pruned_factor_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(factor_search, "CUSTOMERS_PER_TASK", 15)
    monkeypatch.setattr(factor_search, "PRODUCTS_PER_TASK", 300)
    rng = np.random.default_rng(0)
    product_factors = rng.normal(size=(700, 3)) * rng.pareto(3, size=(700, 1))
    customer_factors = rng.normal(size=(40, 3))
    products_by_norm = np.argsort(-np.linalg.norm(product_factors, axis=1)).tolist()
    purchased = {
        0: products_by_norm[:300],
        1: products_by_norm[:-2],
        2: products_by_norm,
        **{n: products_by_norm[n : n + 3] for n in range(3, 40)},
    }
    history_df = spark.createDataFrame(
        [(n, p) for n in purchased for p in purchased[n]],
        "customer_id long, product_id long",
    )

    result_df = factor_search.recommend_top_products(
        create_df_from_columns(
            spark, customer_id=range(40), vector=customer_factors.tolist()
        ),
        create_df_from_columns(
            spark, product_id=range(700), vector=product_factors.tolist()
        ),
        history_df,
    )
    scores = customer_factors @ product_factors.T
    top_products = {
        n: [p for p in np.argsort(-scores[n]).tolist() if p not in purchased[n]][:5]
        for n in purchased
    }
    assert_rows_equal(
        result_df,
        [
            (n, rank, p, float(scores[n, p]))
            for n in top_products
            for rank, p in enumerate(top_products[n], 1)
        ],
    )


def test_small_factor_search_uses_one_block_per_core(spark, monkeypatch):
    original_in_tiles = factor_search.in_tiles
    block_sizes = []

    def in_tiles_spy(left_df, *args):
        block_sizes.extend(
            row["count"] for row in left_df.groupBy("left_block").count().collect()
        )
        return original_in_tiles(left_df, *args)

    monkeypatch.setattr(factor_search, "in_tiles", in_tiles_spy)
    num_cores = spark.sparkContext.defaultParallelism
    customers_df = spark.range(50 * num_cores).selectExpr(
        "id AS customer_id", "array(1D) AS vector"
    )
    products_df = spark.range(10).selectExpr(
        "id AS product_id", "array(double(id)) AS vector"
    )
    history_df = customers_df.selectExpr("customer_id", "9L AS product_id")
    result_df = factor_search.recommend_top_products(
        customers_df, products_df, history_df, 1
    )
    assert_rows_equal(result_df, [(n, 1, 8, 8.0) for n in range(50 * num_cores)])
    assert len(block_sizes) == num_cores and max(block_sizes) < 100


def test_factor_search_scores_smaller_fraction_of_larger_catalogue():
    rng = np.random.default_rng(0)
    customer_factors = rng.exponential(size=(200, 8))
    empty_history = np.zeros((0, 2), int)

    def compute_scored_fraction(num_products: int) -> float:
        product_factors = rng.exponential(size=(num_products, 8)) * rng.pareto(
            2, size=(num_products, 1)
        )
        return factor_search.search_block(
            customer_factors, product_factors, empty_history, 5
        )[2] / (200 * num_products)

    assert compute_scored_fraction(50_000) < compute_scored_fraction(2_000) / 3 < 0.05


def test_segmentation_uses_one_dimension_per_category_at_high_cardinality(spark):
    category_counts = {0: 1_025, 1: 1, 2: 1}
    rows = [
        (n, 2_000 * (n % 3) + k, 1 / category_counts[n % 3])
        for n in range(9)
        for k in range(category_counts[n % 3])
    ]
    profiles_df = spark.createDataFrame(
        rows, "customer_id long, category_id long, share double"
    )
    segments_df = segments.segment_customers(profiles_df, 3)
    assert (
        len(
            {
                (customer % 3, segment)
                for customer, _, segment, _ in collect_sorted_rows(segments_df)
            }
        )
        == 3
    )
    assert segments_df.where("squared_distance > 1e-9").isEmpty()


def test_elasticities_match_dummy_variable_regression(spark, samples):
    shop = str(samples / "sf0.01")
    lines_df = get_sale_lines(
        read_sales(spark, shop),
        item=[as_money("unit_price").alias("price")],
        product=["category_id"],
    )
    sales_pdf = lines_df.where(
        "quantity > 0 AND price > 0 AND category_id IS NOT NULL"
    ).toPandas()
    sales_pdf = sales_pdf.assign(
        units=sales_pdf.quantity.astype(float),
        revenue=(sales_pdf.quantity * sales_pdf.price).astype(float),
    )
    expected = []
    for category, category_pdf in sales_pdf.groupby("category_id"):
        monthly_pdf = category_pdf.groupby(
            ["product_variant_id", "month"], as_index=False
        )[["units", "revenue"]].sum()
        dummies = pd.get_dummies(
            monthly_pdf[["product_variant_id", "month"]].astype(str)
        ).to_numpy(float)
        log_price = np.log(monthly_pdf.revenue / monthly_pdf.units)
        residuals = log_price - dummies @ np.linalg.lstsq(dummies, log_price)[0]
        slope = (
            float(residuals @ np.log(monthly_pdf.units) / (residuals @ residuals))
            if residuals @ residuals >= 1e-6
            else None
        )
        expected.append(
            (
                category,
                len(monthly_pdf),
                monthly_pdf.product_variant_id.nunique(),
                monthly_pdf.month.nunique(),
                slope,
            )
        )
    assert_rows_equal(jobs.price_elasticity(spark, shop), expected)


def test_elasticity_is_null_when_prices_are_collinear_with_fixed_effects(spark):
    months = [NEW_YEAR, shift_month(NEW_YEAR, 1)] * 2
    variants = [1, 1, 2, 2]
    lines_df = create_df_from_columns(
        spark,
        product_variant_id=variants,
        month=months,
        quantity=[5, 3, 2, 9],
        unit_price=[1, 2, 4, 8],
    )
    assert_rows_equal(
        elasticity.estimate_price_elasticities(
            lines_df.selectExpr("*", "7L AS category_id")
        ),
        [(7, 4, 2, 2, None)],
    )


def test_segments_are_compact_with_exact_centroid_distances(spark, shop):
    sales = read_sales(spark, shop)
    category_by_product = dict(
        collect_sorted_rows(
            sales.products.dropna(subset="category_id"), "id", "category_id"
        )
    )
    counts = defaultdict(Counter)
    for customer, product in collect_sorted_rows(get_purchases(sales)):
        if product in category_by_product:
            counts[customer][category_by_product[product]] += 1
    profiles = np.array(
        [
            [
                counts[c][k] / counts[c].total()
                for k in set(category_by_product.values())
            ]
            for c in sorted(counts)
        ]
    )

    assignments = collect_sorted_rows(jobs.customer_segments(spark, shop))
    assert [row[:2] for row in assignments] == [
        (customer, len(counts[customer])) for customer in sorted(counts)
    ]
    labels = np.array([row[2] for row in assignments])
    distances = np.array([row[3] for row in assignments])
    assert set(labels) == set(range(6))
    centroid_distances = np.stack(
        [((profiles - profiles[labels == n].mean(0)) ** 2).sum(1) for n in range(6)],
        axis=1,
    )
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(labels)), labels], abs=1e-9
    )
    assert (distances <= centroid_distances.min(1) + 1e-9).mean() >= 0.95
    assert distances.sum() <= 0.9 * ((profiles - profiles.mean(0)) ** 2).sum()


def test_customers_with_identical_profiles_share_one_segment(spark):
    profiles_df = create_df_from_columns(
        spark, customer_id=[1, 1, 2, 2], category_id=[7, 8, 7, 8], share=[0.5] * 4
    )
    assert_rows_equal(
        segments.segment_customers(profiles_df), [(1, 2, 0, 0.0), (2, 2, 0, 0.0)]
    )


def test_repurchase_scores_identify_returning_customers(spark, shop, tmp_path):
    valid_orders_df = filter_by_status(
        read_table(spark, shop, "orders"), ["paid", "confirmed"]
    )
    prior_order_dates = defaultdict(list)
    returning_customers = set()
    for customer, order_date in collect_sorted_rows(
        valid_orders_df.select("customer_id", parse_date("placed_at")).dropna()
    ):
        if order_date < NEW_YEAR:
            prior_order_dates[customer].append(order_date)
        elif order_date < date(2026, 4, 1):
            returning_customers.add(customer)

    result_df = jobs.repurchase_scores(spark, shop, output=str(tmp_path))
    expected = [
        (c, len(dates), (NEW_YEAR - max(dates)).days, c in returning_customers)
        for c, dates in prior_order_dates.items()
    ]
    assert_rows_equal(result_df.drop("probability"), expected)
    labels, probabilities = np.array(
        collect_sorted_rows(result_df, "bought_again", "probability")
    ).T
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    auc = (
        np.sign(probabilities[labels == 1, None] - probabilities[labels == 0]).mean()
        + 1
    ) / 2
    metrics = TableStore(spark, str(tmp_path)).read("repurchase_scores_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)
    assert len(labels) < 500 or (
        auc >= 0.75 and abs(probabilities.mean() - labels.mean()) <= 0.1
    )


def test_repurchase_scores_have_no_leakage_from_future_orders(spark, untidy_shop):
    orders_df = read_table(spark, untidy_shop, "orders")

    def predict_probabilities(df):
        return repurchase.predict_repurchase(df, Holdout()).select(
            "customer_id", "probability"
        )

    assert_rows_equal(
        predict_probabilities(orders_df.where(parse_date("placed_at") < NEW_YEAR)),
        collect_sorted_rows(predict_probabilities(orders_df)),
    )


def test_repurchase_probability_is_one_half_without_training_examples(spark):
    order = {
        "id": 1,
        "customer_id": 1,
        "status": "paid",
        "placed_at": "2025-12-31 10:00:00",
    }
    orders_df = create_table_df(spark, "shop_orders", [order])
    assert_rows_equal(
        repurchase.predict_repurchase(orders_df, Holdout()), [(1, 1, 1, False, 0.5)]
    )


def test_repurchase_training_periods_are_configurable(spark):
    order = {
        "id": 1,
        "customer_id": 1,
        "status": "paid",
        "placed_at": "2020-01-01 10:00:00",
    }
    scores_df = repurchase.predict_repurchase(
        create_table_df(spark, "shop_orders", [order]), Holdout(), training_periods=18
    )
    assert collect_sorted_rows(scores_df, "probability") == [(1 / 20,)]
