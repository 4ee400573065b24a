"""Cluster customers by the mix of categories they buy from."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstone.operators.joins import skew_join
from tillstone.operators.ranking import number_rows
from tillstone.sources.scratch import materialize

NUM_SEGMENTS = 6


def build_category_profiles(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's ``share`` of the distinct products that each customer bought."""
    categories = products.selectExpr("id AS product_id", "category_id").dropna()
    counts = (
        skew_join(purchases, categories, "product_id")
        .groupBy("customer_id", "category_id")
        .count()
    )
    totals = counts.groupBy("customer_id").agg(F.sum("count").alias("total"))
    with_totals = skew_join(counts, totals, "customer_id")
    return with_totals.selectExpr(
        "customer_id", "category_id", "count / total AS share"
    )


def _assign_clusters(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    category_index = materialize(
        number_rows(
            profiles.select("category_id").distinct(), [], ["category_id"], "slot"
        )
    )
    num_features = category_index.count()
    if num_features < 2:
        return profiles.select("customer_id", F.lit(0).alias("segment"))
    entry = F.struct((F.col("slot") - 1).alias("slot"), "share")
    # A JSON round trip is the only way to build a sparse vector from columns without leaving the JVM.
    sparse = F.expr(
        f"named_struct('type', 0, 'size', {num_features}, 'indices', entries.slot, 'values', entries.share)"
    )
    features = F.from_json(
        F.to_json(F.struct(sparse.alias("features"))),
        StructType().add("features", VectorUDT()),
    )
    customer_vectors = materialize(
        skew_join(profiles, category_index, "category_id")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .sortWithinPartitions("customer_id")
        .select("customer_id", features["features"].alias("features"))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=30, tol=1e-3, predictionCol="segment"
    ).fit(customer_vectors)
    return model.transform(customer_vectors).select("customer_id", "segment")


def segment_customers(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each customer's k-means ``segment`` and the ``squared_distance`` from their profile to its centroid.

    The distance is exact over all categories. It is computed as the centroid's squared norm plus a correction for
    the customer's own categories, so profiles stay sparse.
    """
    assignments = materialize(_assign_clusters(profiles, num_segments, seed))
    shares = skew_join(profiles, assignments, "customer_id")
    segment_sizes = assignments.groupBy("segment").agg(F.count("*").alias("size"))
    centroids = materialize(
        shares.groupBy("segment", "category_id")
        .agg(F.sum("share").alias("total"))
        .join(F.broadcast(segment_sizes), "segment")
        .selectExpr("segment", "category_id", "total / size AS mean")
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(F.col("mean") ** 2).alias("mean_square")
    )
    share = F.col("share")
    customers = (
        skew_join(shares, centroids, ["segment", "category_id"])
        .groupBy("customer_id", "segment")
        .agg(
            F.count("*").alias("category_count"),
            F.sum(share * (share - 2 * F.col("mean"))).alias("correction"),
        )
    )
    squared_distance = F.greatest(
        F.col("mean_square") + F.col("correction"), F.lit(0.0)
    )
    return customers.join(F.broadcast(squared_norms), "segment").select(
        "customer_id",
        "category_count",
        "segment",
        squared_distance.alias("squared_distance"),
    )
