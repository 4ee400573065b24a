"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its result is
materialized as Parquet in the shared scratch directory, so executor loss never forces an earlier stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.llm.decontamination import drop_contaminated
from tillstone.llm.language import filter_by_language, train_language_model
from tillstone.llm.packing import pack_documents, explode_pieces
from tillstone.llm.simhash import drop_near_duplicates
from tillstone.llm.tokenization import DocumentTokenizer
from tillstone.llm.toxicity import drop_toxic, train_toxicity_model
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    If there are no labels, all documents are kept.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous between two languages in ``lang``.

    If no document has a language label, there is no training data, so every document containing a letter is kept.
    """
    model = train_language_model(docs)
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return one row per piece with its token IDs, in sequence order."""
    pieces_df = explode_pieces(
        pack_documents(docs, DocumentTokenizer(spark, None, end_id=2), capacity=4096)
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
