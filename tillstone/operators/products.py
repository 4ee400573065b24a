"""Look up products by name, ignoring case and surrounding whitespace. A name may map to multiple ids."""

from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.errors import ProductLookupError
from tillstone.functions.amounts import sum_or_zero
from tillstone.functions.text import name_key
from tillstone.operators.checks import MAX_ERROR_EXAMPLES
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import SalesTables


def get_product_names(products: DataFrame) -> DataFrame:
    """Return the ``product_id`` and ``product_name`` of every product."""
    return products.selectExpr("id AS product_id", "name AS product_name")


def filter_by_name(products: DataFrame, name: str) -> DataFrame:
    """Return all products with the given name."""
    return products.filter(name_key("name") == name_key(F.lit(name)))


def get_product_variants(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Return the variants of the given products, including inactive ones."""
    return variants.join(
        products.selectExpr("id AS product_id"), "product_id", "left_semi"
    )


def filter_sales_by_product_name(sales: SalesTables, name: str) -> SalesTables:
    """Filter the sales tables to the variants of all products with the given name. Raise if there are none.

    The variants are materialized first so that Spark knows their size and can filter the order lines during
    the scan instead of shuffling them all.
    """
    matches = filter_by_name(sales.products, name)
    variants = materialize(
        get_product_variants(sales.variants.select("id", "product_id"), matches)
    )
    if variants.isEmpty():
        error_prefix = (
            "No product is"
            if matches.isEmpty()
            else "There is no variant of the products"
        )
        raise ProductLookupError(f"{error_prefix} named {name!r}")
    items = sales.items.join(
        variants.selectExpr("id AS product_variant_id"),
        "product_variant_id",
        "left_semi",
    )
    return replace(sales, items=items, variants=variants)


def resolve_product(
    products: DataFrame,
    name: str,
    among: DataFrame | None = None,
    on_ambiguous: Literal["fail", "first"] = "fail",
):
    """Resolve a product name to a single id, optionally restricted to the ``product_id`` values in ``among``.

    Multiple matches raise ``ProductLookupError``, unless ``on_ambiguous="first"``, which returns the lowest id.
    """
    matches = filter_by_name(products, name).selectExpr("id AS product_id")
    if among is not None:
        matches = among.select("product_id").join(matches, "product_id", "left_semi")
    ids = [
        row.product_id
        for row in matches.distinct().orderBy("product_id").take(MAX_ERROR_EXAMPLES)
    ]
    if not ids:
        raise ProductLookupError(
            f"No {'' if among is None else 'bought '}product is named {name!r}"
        )
    if len(ids) > 1 and on_ambiguous != "first":
        raise ProductLookupError(
            f"Several products are named {name!r}, among them {ids}"
        )
    return ids[0]


def build_name_lookup(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Map each ``name_key`` to its products, their variant count, and the resolved id if it is unambiguous."""
    name_keys = products.select(
        F.col("id").alias("product_id"), name_key("name").alias("name_key")
    ).dropna()
    variant_counts = variants.groupBy("product_id").agg(F.count("*").alias("variants"))
    ids = F.sort_array(F.collect_list("product_id"))
    return (
        name_keys.join(variant_counts, "product_id", "left")
        .groupBy("name_key")
        .agg(
            F.count("*").alias("product_count"),
            F.array_join(ids.cast("array<string>"), ",").alias("product_ids"),
            sum_or_zero("variants").alias("variant_count"),
            F.when(F.count("*") == 1, F.min("product_id")).alias("resolved_product_id"),
        )
    )
