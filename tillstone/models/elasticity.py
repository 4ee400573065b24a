"""Estimate price elasticity per category by regressing ln(units) on ln(price) with variant and month fixed effects.

Variant fixed effects are removed by centring each variant's observations. This leaves a least-squares problem with
one dummy variable per calendar month, whose normal equations are summed across tasks and solved per category.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elasticity is not identifiable if the fixed effects fit log prices with a residual sum of squares below this.
MIN_PRICE_VARIATION = 1e-6

# Matrix labels for the two variables, negative so that they cannot collide with month labels.
_UNITS, _PRICE = -2, -1


def _compute_centred_gram_matrix(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Yield the nonzero entries of X'X, where X has a column per variable and per month and is centred by variant."""
    for batch in batches:
        for category_id, variants in batch.groupby("category_id"):
            labels = np.unique(np.concatenate([[_UNITS, _PRICE], *variants["months"]]))
            gram = np.zeros((len(labels), len(labels)))
            for months, log_units, log_prices in zip(
                variants["months"], variants["units"], variants["prices"]
            ):
                design_matrix = np.column_stack(
                    [log_units, log_prices, np.eye(len(months))]
                )
                design_matrix -= design_matrix.mean(axis=0)
                indices = np.searchsorted(labels, [_UNITS, _PRICE, *months])
                gram[np.ix_(indices, indices)] += design_matrix.T @ design_matrix
            row_idx, col_idx = np.nonzero(gram)
            cells = {
                "row": labels[row_idx],
                "column": labels[col_idx],
                "value": gram[row_idx, col_idx],
            }
            yield pd.DataFrame({"category_id": category_id, **cells})


def _solve_elasticity(cells: pd.DataFrame) -> pd.DataFrame:
    labels = np.union1d([_UNITS, _PRICE], cells["row"])
    gram = np.zeros((len(labels), len(labels)))
    gram[
        np.searchsorted(labels, cells["row"]), np.searchsorted(labels, cells["column"])
    ] = cells["value"]
    # Month effects are identified only up to a constant, so use the pseudo-inverse.
    explained_by_months = (
        gram[:2, 2:]
        @ np.linalg.pinv(gram[2:, 2:], rcond=1e-11, hermitian=True)
        @ gram[2:, :2]
    )
    covariation, price_variation = (gram[:2, :2] - explained_by_months)[1]
    elasticity = (
        covariation / price_variation
        if price_variation >= MIN_PRICE_VARIATION
        else np.nan
    )
    return cells[["category_id"]].head(1).assign(elasticity=elasticity)


def estimate_price_elasticities(lines: DataFrame) -> DataFrame:
    """Return each category's ``elasticity`` and sample sizes, estimated from sale lines with a ``unit_price``.

    An observation is a variant and month, with its total quantity and its quantity-weighted mean price.
    """
    quantity = F.col("quantity").cast("double")
    observations = materialize(
        lines.where("quantity > 0 AND unit_price > 0 AND category_id IS NOT NULL")
        .groupBy(
            "category_id",
            "product_variant_id",
            (F.year("month") * 12 + F.month("month")).alias("month"),
        )
        .agg(
            F.sum(quantity).alias("units"),
            F.sum(quantity * F.col("unit_price")).alias("revenue"),
        )
    )
    counts = observations.groupBy("category_id").agg(
        F.count("*").alias("observation_count"),
        F.count_distinct("product_variant_id").alias("variant_count"),
        F.size(F.collect_set("month")).alias("month_count"),
    )
    history = F.collect_list(
        F.expr("struct(month, ln(units) AS units, ln(revenue / units) AS price)")
    ).alias("seen")
    variants = (
        observations.groupBy("category_id", "product_variant_id")
        .agg(history)
        .where("size(seen) > 1")
    )
    series = variants.selectExpr(
        "category_id",
        "seen.month AS months",
        "seen.units AS units",
        "seen.price AS prices",
    )
    cells = series.mapInPandas(
        _compute_centred_gram_matrix,
        "category_id bigint, row bigint, column bigint, value double",
    )
    gram = cells.groupBy("category_id", "row", "column").agg(
        F.sum("value").alias("value")
    )
    elasticities = gram.groupBy("category_id").applyInPandas(
        _solve_elasticity, "category_id bigint, elasticity double"
    )
    return counts.join(elasticities, "category_id", "left")
