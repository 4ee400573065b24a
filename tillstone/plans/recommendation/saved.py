"""The persisted interactions dataset, shared by batch and streaming jobs through a table store."""

from pyspark.sql import DataFrame

from tillstone.operators.checks import validate_sales, require_columns
from tillstone.operators.lines import Statuses, get_purchases
from tillstone.operators.matrix import interactions
from tillstone.sources.layouts import PURCHASE_COLUMNS
from tillstone.sources.store import Replace, TableStore
from tillstone.sources.tables import SalesTables

INTERACTIONS = "interactions"
INTERACTION_KEY = ["customer_id", "product_id"]


def build_full_refresh(
    sales: SalesTables, statuses: Statuses, file_format: str = "parquet"
) -> Replace:
    """Return the ``Replace`` operation that rebuilds the dataset from the sales tables."""
    return Replace(
        interactions(get_purchases(sales, statuses), sales.products), file_format
    )


def read_saved_purchases(store: TableStore) -> DataFrame:
    """Read the customer-product pairs from the saved dataset."""
    df = store.read(INTERACTIONS)
    require_columns(
        df, [*INTERACTION_KEY, "purchased"], "The saved interactions dataset"
    )
    return df.select(INTERACTION_KEY)


def build_commit_metadata(statuses: Statuses) -> dict[str, object]:
    """Build the commit metadata that records which order statuses counted as a purchase."""
    return {
        "interactions_statuses": None if statuses is None else sorted(set(statuses))
    }


def is_reusable(store: TableStore, statuses: Statuses) -> bool:
    """Return whether the dataset was saved for these statuses. Partial writes are uncommitted and do not count."""
    return INTERACTIONS in store and store.has_marks(build_commit_metadata(statuses))


def reuse_or_build(
    store: TableStore, sales: SalesTables, statuses: Statuses, refresh: bool = False
) -> DataFrame:
    """Return the saved purchases, building and saving them first if they are not reusable or ``refresh`` is set.

    The sales tables are always validated, so invalid input fails the job whether the dataset is rebuilt or reused.
    """
    validate_sales(sales, PURCHASE_COLUMNS)
    if refresh or not is_reusable(store, statuses):
        store.commit(
            {INTERACTIONS: build_full_refresh(sales, statuses)},
            build_commit_metadata(statuses),
        )
    return read_saved_purchases(store)
