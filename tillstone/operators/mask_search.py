"""Find the most similar products for each bitmask of hot customers, without self-joining their purchases.

Products bought by the same hot customers are represented by one mask. Blocks of masks are compared with blocks of
candidates using a vectorized bitwise AND and bit count, so only masks and short top-k lists are shuffled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.parallel import in_tiles

# Target number of masks, and of candidates, per task.
BLOCK_ROWS = 250_000

# Fewer masks than this do not justify the overhead of a separate task.
_MIN_MASKS_PER_TASK = 256


def find_top_candidates_by_mask(
    masks: DataFrame,
    candidates: DataFrame,
    count: int,
    max_masks: int,
    max_candidates: int,
) -> DataFrame:
    """Return a superset of the top ``count`` candidates for each ``giants`` mask, with their ``shared_buyers``.

    ``candidates`` has the columns ``other_product_id``, ``other_buyers`` and ``other_giants``. Only hot customers
    count as shared buyers. ``max_masks`` and ``max_candidates`` are upper bounds on the row counts and determine
    how the work is partitioned.
    """

    def score_tile(mask_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        candidate_block = candidate_block.sort_by("other_product_id").select(
            ["other_product_id", "other_buyers", "other_giants"]
        )
        other_masks = candidate_block["other_giants"].to_numpy()
        buyer_counts = candidate_block["other_buyers"].to_numpy().astype(float)
        mask_indices = []
        candidate_indices = []
        shared_counts = []
        for mask_index, mask in enumerate(mask_block["giants"].to_numpy()):
            shared_buyers = np.bitwise_count(other_masks & mask)
            scores = np.square(shared_buyers, dtype=np.uint16) / buyer_counts
            # Use the top scores of a sample as a threshold to prune most candidates and avoid a full sort.
            threshold = np.sort(scores[:: max(len(scores) // (count * 64), 1)])[
                -count:
            ].min(initial=np.inf)
            eligible_indices = np.flatnonzero(
                scores >= threshold if threshold else scores > 0
            )
            top_indices = eligible_indices[
                np.argsort(-scores[eligible_indices], kind="stable")[:count]
            ]
            mask_indices += [mask_index] * len(top_indices)
            candidate_indices += top_indices.tolist()
            shared_counts += shared_buyers[top_indices].tolist()
        result = candidate_block.take(
            pa.array(candidate_indices, pa.int64())
        ).drop_columns("other_giants")
        result = result.append_column(
            "giants", mask_block["giants"].take(pa.array(mask_indices, pa.int64()))
        )
        return result.append_column(
            "shared_buyers", pa.array(shared_counts, pa.int64())
        )

    parallelism = masks.sparkSession.sparkContext.defaultParallelism
    num_mask_blocks = max(
        math.ceil(max_masks / BLOCK_ROWS),
        min(math.ceil(max_masks / _MIN_MASKS_PER_TASK), parallelism),
    )
    num_candidate_blocks = math.ceil(max_candidates / BLOCK_ROWS)
    schema_df = candidates.selectExpr(
        "other_product_id",
        "other_buyers",
        "other_giants AS giants",
        "0L AS shared_buyers",
    )
    return in_tiles(
        masks.withColumn(
            "left_block", F.pmod(F.hash("giants"), F.lit(num_mask_blocks))
        ),
        candidates.withColumn(
            "right_block",
            F.pmod(F.hash("other_product_id"), F.lit(num_candidate_blocks)),
        ),
        (num_mask_blocks, num_candidate_blocks),
        score_tile,
        schema_df.schema.toNullable(),
    )
