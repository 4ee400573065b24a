"""Pack embeddings into binary for the nearest-neighbour operators, reducing shuffle and conversion costs."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm.tasks import map_batches


def filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``vec_id`` and a nonzero ``embedding`` whose components are all finite."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return embeddings.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def infer_dimension(embeddings: DataFrame) -> int:
    """Return the most common dimension among valid embeddings, choosing the largest on ties."""
    dim_counts = (
        filter_valid_embeddings(embeddings)
        .groupBy(F.size("embedding").alias("dims"))
        .count()
    )
    return next(
        (
            row.dims
            for row in dim_counts.orderBy(F.desc("count"), F.desc("dims")).take(1)
        ),
        1,
    )


def pack_embeddings(embeddings: DataFrame, dims: int) -> DataFrame:
    """Losslessly pack distinct valid rows of dimension ``dims`` as ``vec_id``, ``vector`` and its hash ``node``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Adding zero normalizes -0.0 to 0.0, so both serialize to the same bytes.
            values = batch["embedding"].flatten().to_numpy().reshape(-1, dims) + 0
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "vector": pa.array(map(bytes, values), pa.binary()),
                }
            )

    dtype = (
        "array<float>"
        if dict(embeddings.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    valid_df = filter_valid_embeddings(embeddings).select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast(dtype)
    )
    vectors = map_batches(
        valid_df.filter(F.size("embedding") == dims),
        pack_batches,
        "vec_id bigint, vector binary",
    )
    return vectors.distinct().withColumn("node", F.xxhash64("vector"))


def unpack_vectors(vectors: pa.BinaryArray, dims: int) -> np.ndarray:
    """Unpack a non-empty array of packed vectors into a float64 matrix with one row per vector."""
    byte_width = len(vectors[0].as_py())
    packed = vectors.cast(pa.binary(byte_width))
    values = np.frombuffer(
        packed.buffers()[1],
        f"f{byte_width // dims}",
        len(packed) * dims,
        packed.offset * byte_width,
    )
    return values.reshape(-1, dims).astype(np.float64)


def with_distance(pairs: DataFrame, dims: int) -> DataFrame:
    """Replace the packed ``vector`` and ``target`` columns with their Euclidean ``distance``."""

    def add_distance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            differences = unpack_vectors(batch["vector"], dims) - unpack_vectors(
                batch["target"], dims
            )
            distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
            yield batch.drop_columns(["vector", "target"]).append_column(
                "distance", distances
            )

    return map_batches(
        pairs,
        add_distance,
        pairs.drop("vector", "target").schema.add("distance", "double").toNullable(),
    )
