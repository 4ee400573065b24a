"""Stages downstream of the raw load. Each records the state of its inputs and is skipped if they are unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.amounts import sum_or_zero
from tillstone.operators import customers, demand, loading, matrix, sales_calendar
from tillstone.operators.checks import require_unique
from tillstone.operators.joins import union_all
from tillstone.operators.lines import get_purchases
from tillstone.operators.records import Layouts
from tillstone.operators.staging import cast_columns
from tillstone.sources.layouts import SALES_TABLES
from tillstone.sources.store import Replace, TableStore
from tillstone.sources.tables import SalesTables

# Maps each dataset to the column summed for its control total.
_MEASURES = {
    "customer_metrics": "category_count",
    "daily_sales": "sales",
    "monthly_demand": "actual",
    "interactions": "purchased",
}


def update_staging(staging: TableStore, raw: TableStore, layouts: Layouts) -> None:
    """Deduplicate, validate and cast the raw tables, then publish them to staging. Ids remain strings.

    Deliveries overlap, so exact duplicates are expected. Conflicting records with the same id raise an error.
    """
    files_loaded = loading.loaded_files(raw).count()
    if staging.marks.get("files_loaded") == files_loaded:
        return
    loading.require_complete_load(raw, layouts)
    tables = {table: raw.read(table).distinct().replace("", None) for table in layouts}
    require_unique(tables, ["id"])
    staging.commit(
        {table: Replace(cast_columns(df)) for table, df in tables.items()},
        {"files_loaded": files_loaded},
    )


def update_datasets(datasets: TableStore, staging: TableStore) -> None:
    """Rebuild the four datasets from staging and publish them in a single commit."""
    if datasets.marks.get("staging_version") == staging.version:
        return
    sales = SalesTables(*map(staging.read, SALES_TABLES))
    tables = {
        "customer_metrics": customers.compute_customer_metrics(sales),
        "daily_sales": sales_calendar.build_gap_filled_daily_sales(sales.orders),
        "monthly_demand": demand.build_product_series(sales),
        "interactions": matrix.interactions(get_purchases(sales), sales.products),
    }
    datasets.commit(
        {name: Replace(df) for name, df in tables.items()},
        {"staging_version": staging.version},
    )


def compute_control_totals(datasets: TableStore) -> DataFrame:
    """Compute the row count and measure sum of each published dataset."""
    return union_all(
        datasets.read(name).select(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            sum_or_zero(measure).cast("decimal(28,3)").alias("measure_sum"),
        )
        for name, measure in _MEASURES.items()
    )
