"""Jobs that publish typed tables. Invalid rows are quarantined with their raw values and a reject reason.

Each table is committed atomically with its quarantine table, and a rerun overwrites both.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators import attributes, staging, strict_staging
from tillstone.operators.checks import validate_sales
from tillstone.sources.deliveries import filter_csv_files, list_files
from tillstone.sources.scratch import materialize, scratch_scope
from tillstone.sources.store import Replace, TableStore, Drop
from tillstone.sources.tables import read_sales, read_table, read_tables

_VALID_CONDITION = "reject_reason IS NULL"
_REJECTED_CONDITION = "reject_reason IS NOT NULL"


def stage_orders(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Publish ``staged_orders`` and ``quarantined_orders``, and return the union of both published tables."""
    store = TableStore(spark, output)
    validated = staging.validate_orders(read_table(spark, location, "orders"))
    store.commit(
        {
            "staged_orders": Replace(
                staging.select_staging_order_columns(
                    validated.filter(_VALID_CONDITION)
                ).drop("reject_reason")
            ),
            "quarantined_orders": Replace(validated.filter(_REJECTED_CONDITION)),
        }
    )
    rejected = staging.select_staging_order_columns(store.read("quarantined_orders"))
    return store.read("staged_orders").unionByName(rejected, allowMissingColumns=True)


@scratch_scope()
def sales_fact_build(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Publish ``sales_fact`` and ``quarantined_lines``, and return the union of both published tables.

    The fact table is partitioned by year and sorted by date, so that date range queries benefit from partition
    pruning and data skipping.
    """
    store = TableStore(spark, output)
    sales = validate_sales(read_sales(spark, location))
    validated = materialize(staging.validate_lines(sales))
    fact = (
        staging.select_fact_line_columns(validated.filter(_VALID_CONDITION))
        .drop("reject_reason")
        .distinct()
    )
    sorted_fact = fact.withColumn(
        "sale_year", F.year("sale_date")
    ).sortWithinPartitions("sale_year", "sale_date")
    store.commit(
        {
            "sales_fact": Replace(sorted_fact, partition_by=["sale_year"]),
            "quarantined_lines": Replace(
                validated.filter(_REJECTED_CONDITION).distinct()
            ),
        }
    )
    rejected = staging.select_fact_line_columns(store.read("quarantined_lines"))
    return (
        store.read("sales_fact")
        .drop("sale_year")
        .unionByName(rejected, allowMissingColumns=True)
    )


def stage_variant_attributes(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Publish ``variant_attributes``, with a typed column per attribute, and ``quarantined_attributes``.

    Returns the state and typed value of each variant and attribute. If there are too many attributes for one table,
    the rest are written to ``variant_attributes_2`` and so on.
    """
    values, definitions = read_tables(
        spark, location, "variant_attribute_values", "attribute_defs"
    )
    parsed = materialize(attributes.parse_attributes(values, definitions))
    main_table, *overflow_tables = attributes.pivot_attributes(parsed, definitions)
    store = TableStore(spark, output)
    store.commit(
        {
            **{
                name: Drop()
                for name in store.tables()
                if re.fullmatch(r"variant_attributes_\d+", name)
            },
            **{
                f"variant_attributes_{number}": Replace(table)
                for number, table in enumerate(overflow_tables, start=2)
            },
            "variant_attributes": Replace(main_table),
            "quarantined_attributes": Replace(
                attributes.get_rejected_values(values, parsed)
            ),
        }
    )
    return parsed


def strict_delivery_staging(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Stage each delivery's orders and lines atomically, and return the outcome of each delivery.

    A delivery is rejected if any total, sale timestamp or quantity fails to parse, or if a file is missing or
    malformed. Publishes ``delivered_orders``, ``delivered_lines``, ``failing_files`` and ``failing_values``.
    """
    store = TableStore(spark, output)
    files = list_files(spark, location)
    folders = files.select("folder").distinct()
    with scratch_scope():
        tables = strict_staging.stage_deliveries(folders, filter_csv_files(files))
        store.commit({name: Replace(df) for name, df in tables.items()})
    return strict_staging.summarize_delivery_outcomes(
        folders, **{name: store.read(name) for name in tables}
    )
