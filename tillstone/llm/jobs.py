"""Training-data jobs. Each applies one operator to a full table in the input directory and returns row-level results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.llm import (
    chat,
    decontamination,
    language,
    packing,
    simhash,
    token_files,
    toxicity,
    warc,
)
from tillstone.llm.graph_search import search
from tillstone.llm.html_text import extract_main_text
from tillstone.llm.nn_descent import build_graph
from tillstone.llm.tokenization import DocumentTokenizer
from tillstone.sources.store import TableStore
from tillstone.sources.tables import read_table, read_tables


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Assignments are stable as the table grows."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate such as menus, adverts and comments."""
    return extract_main_text(read_table(spark, location, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity_scores(
    spark: SparkSession, location: str, *, examples_per_label: int = 10_000
) -> DataFrame:
    """Train a toxicity model with a 20% holdout and score every document."""
    documents, labels = read_tables(spark, location, "documents", "labels")
    is_held_out = _in_fold(0, 5)
    model = toxicity.train_toxicity_model(
        documents, labels.filter(~is_held_out), examples_per_label
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def language_predictions(
    spark: SparkSession, location: str, *, examples_per_language: int = 5_000
) -> DataFrame:
    """Train a language classifier with a 25% holdout and predict the language of every document."""
    documents = read_table(spark, location, "documents")
    is_held_out = _in_fold(2, 4)
    model = language.train_language_model(
        documents.filter(~is_held_out), examples_per_language
    )
    predictions = language.identify_language(documents, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def packed_pieces(
    spark: SparkSession,
    location: str,
    *,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    capacity: int = 4096,
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and token id checksum."""
    tokenizer = DocumentTokenizer(spark, tokenizer_file, end_id)
    pieces = packing.explode_pieces(
        packing.pack_documents(
            read_table(spark, location, "documents"), tokenizer, capacity
        )
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def simhash_components(
    spark: SparkSession, location: str, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, location, "documents"), shingle_words, max_distance
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def chat_digests(spark: SparkSession, location: str) -> DataFrame:
    """Format each conversation for training and return round-trip digests of its turns and loss mask."""
    records = chat.turn_rows_to_records(read_table(spark, location, "conversations"))
    return chat.compute_round_trip_digests(chat.format_conversations(records))


def warc_round_trip(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC, deduplicating identical HTML payloads, and read the records back."""
    store = TableStore(spark, output)
    warc.write_warc(read_table(spark, location, "pages"), store)
    return warc.read_warc(store).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(
    spark: SparkSession,
    location: str,
    *,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    documents, benchmark = read_tables(spark, location, "documents", "benchmark")
    rules = decontamination.MatchRules(shingle_words, min_similarity)
    return decontamination.mark_contaminated(documents, benchmark, rules)


def token_file_round_trip(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write all documents to compressed token files, read them back, and return each document's offset and checksum."""
    store = TableStore(spark, output)
    tokenizer = DocumentTokenizer(spark, tokenizer_file, end_id)
    token_files.write_token_files(
        read_table(spark, location, "documents"), tokenizer, store
    )
    documents = token_files.read_token_files(store)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def nearest_vectors(
    spark: SparkSession, location: str, *, count: int = 10, query_every: int = 100
) -> DataFrame:
    """Index all embeddings and find the nearest neighbours of each vector whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, location, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return search(build_graph(embeddings), queries, count)
