"""Steps of other jobs, exposed as standalone jobs. Their ``location`` is not a folder of the shop's source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstone.defaults import DEFAULT_TOP_K, RECOMMENDATION_PRODUCT
from tillstone.plans.ingestion import any_tables
from tillstone.plans.recommendation import stored
from tillstone.sources.catalog import RawNamespace
from tillstone.sources.deliveries import list_csv_files
from tillstone.sources.literals import create_literal_df
from tillstone.sources.store import TableStore


def load_deliveries(
    spark: SparkSession, location: str, *, namespace: str | None = None
) -> DataFrame:
    """Load all delivered tables into a namespace, ingesting each file exactly once across interruptions and reruns."""
    return any_tables.load(
        RawNamespace(spark, namespace), list_csv_files(spark, location)
    )


def store_similarities(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Publish the catalogue and similarities for the interactions CSV at ``location``, and return the similarities."""
    store = TableStore(spark, output)
    stored.publish_product_similarities(store, location)
    return store.read(stored.SIMILARITIES)


def recommend_from_store(
    spark: SparkSession,
    location: str,
    *,
    names: Sequence[str] = (RECOMMENDATION_PRODUCT,),
    count: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank similar products for the given product names, using the ``store_similarities`` output at ``location``."""
    requests = create_literal_df(spark, [(name,) for name in names], "name string")
    return stored.get_recommendations(
        TableStore(spark, location), requests, count
    ).orderBy("name_key", "rank")
