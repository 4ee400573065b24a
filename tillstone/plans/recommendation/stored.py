"""Precompute product similarities from an interactions CSV, then serve recommendations from the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.parsing import as_number
from tillstone.functions.text import name_key
from tillstone.operators import matrix, similarity
from tillstone.operators.checks import require_columns, require_values
from tillstone.operators.recommendations import with_product_names
from tillstone.sources.csv_tables import read_csv_table
from tillstone.sources.scratch import materialize
from tillstone.sources.store import Replace, TableStore

CATALOGUE = "product_catalogue"
SIMILARITIES = "product_similarities"


def read_interactions(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read any interactions CSV and return its purchases and the ``id`` and ``name`` of each purchased product."""
    df = read_csv_table(spark, path)
    require_columns(
        df, ["customer_id", "product_id", "product_name", "purchased"], path
    )
    df = df.withColumn("purchased", as_number("purchased"))
    require_values(df, "purchased", [0, 1])
    positive_interactions = df.filter("purchased = 1").dropna(
        subset=["customer_id", "product_id"]
    )
    purchases = materialize(
        positive_interactions.select("customer_id", "product_id").distinct()
    )
    return purchases, matrix.build_product_catalog(positive_interactions).toDF(
        "id", "name"
    )


def publish_product_similarities(store: TableStore, path: str) -> None:
    """Publish the product catalogue and all positive similarity scores computed from an interactions CSV."""
    purchases, catalogue = read_interactions(store.spark, path)
    scores = similarity.compute_product_similarity(
        purchases, similarity.stable_cosine_similarity()
    )
    store.commit({CATALOGUE: Replace(catalogue), SIMILARITIES: Replace(scores)})


def get_recommendations(
    store: TableStore, requests: DataFrame, top_k: int
) -> DataFrame:
    """Return the lookup ``outcome`` and ranked recommendations for each distinct ``name``.

    A name with no recommendations gets a single row with rank 0.
    """
    catalogue = store.read(CATALOGUE)
    grouped_by_name = catalogue.groupBy(name_key("name").alias("name_key"))
    name_lookup = grouped_by_name.agg(
        F.count("*").alias("matches"), F.min("id").alias("first_id")
    )
    request_matches = (
        requests.select(name_key("name").alias("name_key"))
        .dropna()
        .distinct()
        .join(name_lookup, "name_key", "left")
    )
    is_unique_match = F.col("matches") == 1
    outcome = (
        F.when(is_unique_match, "found")
        .when(~is_unique_match, "ambiguous")
        .otherwise("unknown")
    )
    target_id = F.when(is_unique_match, F.col("first_id"))
    resolved = materialize(
        request_matches.select(
            "name_key", outcome.alias("outcome"), target_id.alias("product_id")
        )
    )

    products = catalogue.selectExpr("id AS product_id")
    rankings = similarity.rank_from_scores(
        store.read(SIMILARITIES), products, resolved.dropna(), top_k
    )
    recommendations = resolved.join(rankings, "product_id", "left").selectExpr(
        "name_key",
        "outcome",
        "coalesce(rank, 0) AS rank",
        "other_product_id AS product_id",
        "similarity",
    )
    return with_product_names(recommendations, catalogue, "product_id", "product_name")
