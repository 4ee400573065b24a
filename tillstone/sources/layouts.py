"""Column lists and schemas for the retailer's tables."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

# Column names in the order in which the shop system exports them.
_EXPORT_COLUMNS = {
    "customers": "id person_type legal_name trade_name tax_id state_registration email phone is_active "
    "created_at updated_at",
    "order_items": "id order_id product_variant_id quantity unit_price icms_rate ipi_rate line_total",
    "orders": "id order_number channel customer_id salesperson_id location_id status subtotal "
    "discount_amount total placed_at created_at updated_at",
    "payments": "id order_id method installments amount status paid_at created_at updated_at",
    "product_variants": "id product_id sku barcode_ean sale_price cost_price weight_kg icms_rate ipi_rate "
    "is_active created_at updated_at",
    "products": "id name description brand_id category_id ncm_code unit_of_measure is_active "
    "created_at updated_at",
}

EXPECTED_COLUMNS = {
    table: tuple(columns.split()) for table, columns in _EXPORT_COLUMNS.items()
}

SALES_TABLES = ("orders", "order_items", "product_variants", "products")

# Columns required from each sales table by the recommender and by the forecast, and the union of the two.
PURCHASE_COLUMNS = {
    "orders": ("id", "customer_id", "status"),
    "order_items": ("order_id", "product_variant_id"),
    "product_variants": ("id", "product_id"),
    "products": ("id", "name"),
}
DEMAND_COLUMNS = {
    **PURCHASE_COLUMNS,
    "orders": ("id", "status", "placed_at"),
    "order_items": ("order_id", "product_variant_id", "quantity"),
}
REQUIRED_COLUMNS = {
    table: sorted({*PURCHASE_COLUMNS[table], *DEMAND_COLUMNS[table]})
    for table in SALES_TABLES
}

_STREAMED_COLUMNS = {
    **EXPECTED_COLUMNS,
    "order_updates": ("update_id", *EXPECTED_COLUMNS["orders"]),
    "landing_files": ("file_id", "folder", "file_name", "content"),
}


def is_id_column(name: str) -> bool:
    """Return whether a column is an integer ID. ``tax_id`` is a string, like every other exported column."""
    return name == "id" or (name.endswith("_id") and name != "tax_id")


def get_stream_schema(table: str) -> StructType:
    """Return an explicit schema for a streaming source, which may not have any files to infer it from yet."""
    return StructType(
        [
            StructField(name, LongType() if is_id_column(name) else StringType())
            for name in _STREAMED_COLUMNS[table]
        ]
    )
