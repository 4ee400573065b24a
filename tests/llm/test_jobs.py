"""Integration tests for the jobs and the corpus pipeline, using the sample tables."""

import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, documents, get_reference_token_ids, prose
from tests.support import (
    assert_rows_equal,
    assert_scalable,
    collect_sorted_rows,
    scalable_writes,
)
from tillstone.cli import build_parser
from tillstone.crosscheck import build_duckdb_sql
from tillstone.llm import jobs
from tillstone.registry import discover_jobs
from tillstone.sources.scratch import materialize

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels", "conversations")


@pytest.fixture(scope="module")
def sql(spark, samples):
    """Return a DuckDB query function over the sample tables and job results, which are registered by job name."""
    sf_dir = samples / "sf0.01"
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{sf_dir}/{table}.parquet'")

    def run_job(job):
        result_df = job(spark, str(sf_dir))
        assert_scalable(result_df)
        return result_df.toArrow()

    jobs_by_name = {"pipeline": corpus_pipeline.run, **discover_jobs(jobs)}
    with scalable_writes(), ThreadPoolExecutor(4) as pool:
        for name, result in zip(jobs_by_name, pool.map(run_job, jobs_by_name.values())):
            connection.register(name, result)
    return lambda statement: connection.sql(statement).fetchall()


def test_jobs_are_exposed_as_cli_commands():
    assert (
        build_parser(discover_jobs(jobs))
        .parse_args("packed_pieces somewhere --capacity 8".split())
        .capacity
        == 8
    )


def test_page_text_matches_article_content(sql):
    for html, text in sql(
        "SELECT html, text FROM pages LEFT JOIN page_texts USING (page_id)"
    ):
        article = re.sub(
            "<.*?>", " ", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        assert (
            text.split() == article.replace("&quot;", '"').replace("&amp;", "&").split()
        )


def test_classifiers_meet_accuracy_thresholds_on_held_out_documents(sql):
    for job, fold, num_folds in [
        ("toxicity_scores", 0, 5),
        ("language_predictions", 2, 4),
    ]:
        rows = sql(
            f"SELECT doc_id, held_out FROM documents LEFT JOIN {job} USING (doc_id)"
        )
        assert all(
            held_out == (zlib.crc32(str(doc_id).encode()) % num_folds == fold)
            for doc_id, held_out in rows
        )
    accuracy_query = "SELECT avg(({})::INT) FROM {} USING (doc_id) WHERE held_out"
    assert (
        sql(accuracy_query.format("predicted = toxic", "toxicity_scores JOIN labels"))[
            0
        ][0]
        >= 0.95
    )
    assert (
        sql(
            accuracy_query.format(
                "lang_pred = lang", "language_predictions JOIN documents"
            )
        )[0][0]
        >= 0.99
    )


def test_warc_round_trip_matches_reference_sql(sql):
    assert sorted(sql("FROM warc_round_trip")) == sorted(
        sql(build_duckdb_sql(jobs.warc_round_trip))
    )


def test_chat_digests_match_reference_sql(sql):
    expected = sql("""
        SELECT conv_id, sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn))
        FROM conversations GROUP BY conv_id ORDER BY conv_id""")
    assert (
        sql("SELECT conv_id, turns_sha256 FROM chat_digests ORDER BY conv_id")
        == expected
    )


def test_checksums_match_reference_token_ids(sql):
    def crc32(ids: list[int]) -> int:
        return zlib.crc32(b"".join(value.to_bytes(4, "little") for value in ids))

    tokens_by_doc = {
        doc_id: get_reference_token_ids(text, 1)
        for doc_id, text in sql("SELECT doc_id, text FROM documents")
    }
    offset = 0
    for doc_id, row in zip(
        sorted(tokens_by_doc),
        sql("FROM token_file_round_trip ORDER BY doc_id"),
        strict=True,
    ):
        assert row == (
            doc_id,
            offset,
            len(tokens_by_doc[doc_id]),
            crc32(tokens_by_doc[doc_id]),
        )
        offset += len(tokens_by_doc[doc_id])
    for doc_id, piece_start, length, checksum in sql(
        "SELECT doc_id, start, length, ids_crc32 FROM packed_pieces"
    ):
        assert checksum == crc32(
            [*tokens_by_doc[doc_id][:-1], 2][piece_start : piece_start + length]
        )
    ((num_packed_tokens, num_sequences),) = sql(
        "SELECT sum(length), count(DISTINCT sequence_id) FROM packed_pieces"
    )
    assert num_packed_tokens == offset > 0.99 * 4096 * num_sequences


def test_duplicates_share_component_and_contaminated_documents_are_flagged(sql):
    assert not sql("""
        SELECT text FROM documents JOIN simhash_components USING (doc_id)
        GROUP BY text HAVING count(DISTINCT component_id) > 1""")
    assert not sql(
        "FROM simhash_components WHERE NOT regexp_full_match(fingerprint, '[0-9a-f]{16}')"
    )
    contaminated_ids = sql(
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    )
    assert contaminated_ids and set(
        sql("SELECT doc_id FROM benchmark_contamination WHERE contaminated")
    ) == set(contaminated_ids)


def test_nearest_vectors_meet_recall_threshold(sql):
    exact_neighbours = sql(
        """
        SELECT q.vec_id, e.vec_id FROM embeddings q JOIN embeddings e ON q.vec_id % 100 = 0 AND q.vec_id <> e.vec_id
        QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY list_distance(q.embedding, e.embedding)) <= 10"""
    )
    assert len(
        set(exact_neighbours) & set(sql("SELECT query_id, vec_id FROM nearest_vectors"))
    ) >= 0.9 * len(exact_neighbours)


def test_pipeline_packs_clean_documents_and_filters_the_rest(sql):
    packed_docs_query = "(FROM documents WHERE doc_id IN (SELECT doc_id FROM pipeline))"
    component_ids = sql(
        f"SELECT component_id FROM {packed_docs_query} JOIN simhash_components USING (doc_id)"
    )
    assert len(component_ids) == len(set(component_ids))
    assert not sql(
        f"FROM {packed_docs_query} JOIN benchmark_contamination USING (doc_id) WHERE contaminated"
    )
    (retention_rates,) = sql("""
        SELECT avg((doc_id IN (SELECT doc_id FROM pipeline))::INT) FILTER (toxic = 0),
               avg((doc_id IN (SELECT doc_id FROM pipeline))::INT) FILTER (toxic = 1)
        FROM labels JOIN simhash_components USING (doc_id) JOIN benchmark_contamination USING (doc_id)
        WHERE doc_id = component_id AND NOT contaminated""")
    assert retention_rates[0] >= 0.99 and retention_rates[1] <= 0.2


@pytest.mark.parametrize("copies", [0, 2])
def test_stages_handle_edge_case_rows_column_collisions_and_empty_tables(
    spark, tmp_path, copies
):
    clean_rows = [(20, prose(0, 30_000)), (None, prose(1, 40))]
    leaked_text = prose(2, 20)
    corpus_df = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS[:3]), *clean_rows, (21, leaked_text)] * copies,
    ).selectExpr("*", "'aa' AS lang")
    documents(spark, [(1, leaked_text), (None, None)], "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    spark.createDataFrame([(20, None)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        input_columns = corpus_df.columns
        corpus_df = materialize(stage(spark, corpus_df, str(tmp_path)))
        assert corpus_df.columns == input_columns
    assert_rows_equal(corpus_df.select("doc_id", "text"), clean_rows[:copies])
    token_counts_df = (
        pack(spark, corpus_df, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert dict(collect_sorted_rows(token_counts_df)) == {
        doc_id: len(get_reference_token_ids(text, 2))
        for doc_id, text in clean_rows[:copies]
    }
