"""Lossless round-trip tests for tokenization, sequence packing and token files."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    prose,
    get_tokenizer_path,
)
from tests.support import collect_sorted_rows
from tillstone.llm import packing, token_files, tokenization
from tillstone.llm.rans import FrequencyTable
from tillstone.llm.tokenization import DocumentTokenizer
from tillstone.sources.store import TableStore

CORPUS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, prose(0, 20_000), *(prose(n, n % 90) for n in range(400))],
        start=-5,
    )
]


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(spark, monkeypatch, name):
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 20)
    monkeypatch.setattr(tokenization, "_TEXT_BYTES_AT_ONCE", 50)
    tokenizer = DocumentTokenizer(spark, get_tokenizer_path(name), 9)
    text_fragments = st.sampled_from(
        [*filter(None, EDGE_CASE_TEXTS[:-1]), " ", "\n", "'s"]
    ) | st.text(max_size=3)

    @settings(max_examples=60, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(text_fragments, max_size=6).map("".join), max_size=8
        )
    )
    def assert_matches_reference(texts):
        batch = pa.record_batch(
            {
                "doc_id": pa.array(range(len(texts))),
                "text": pa.array(texts, pa.string()),
            }
        )
        actual = [ids.tolist() for _, ids in tokenizer.documents([batch])]
        assert actual == [
            get_reference_token_ids(text, 9, get_tokenizer_path(name)) for text in texts
        ]

    assert_matches_reference()


def test_packing_selects_best_fit_and_evicts_fullest_window():
    pieces = [packing.Piece(0, 0, size, bytes(4 * size)) for size in (6, 7, 2, 5, 4, 3)]
    windows = [
        ([piece.length for piece in w.pieces], w.is_leftover)
        for w in packing.pack_best_fit(pieces, 10, 2)
    ]
    assert windows == [([7, 2], False), ([6, 4], False), ([5, 3], True)]


def test_packing_includes_each_token_exactly_once_with_little_padding(spark):
    corpus_df = documents(spark, CORPUS).repartition(20)
    sequences_df = packing.pack_documents(
        corpus_df, DocumentTokenizer(spark, None, 2), 512, open_windows=8, pad_id=7
    )
    rows = sequences_df.collect()
    tokens_by_doc = defaultdict(list)
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        assert [piece.offset for piece in row.pieces] + [row.n_tokens] == [
            0,
            *accumulate(p.length for p in row.pieces),
        ]
        assert decode_token_ids(row.token_ids)[row.n_tokens :] == [7] * (
            512 - row.n_tokens
        ) * (row.n_tokens.bit_count() > 1)
    assert sum(row.n_tokens for row in rows) > 0.97 * 512 * len(rows)

    pieces = collect_sorted_rows(
        packing.explode_pieces(sequences_df),
        "doc_id",
        "start",
        "token_ids",
        "doc_tokens",
    )
    for doc_id, start, data, doc_tokens in pieces:
        assert start == len(tokens_by_doc[doc_id]) and (start == 0 or doc_tokens > 512)
        tokens_by_doc[doc_id] += decode_token_ids(data)
    assert tokens_by_doc == {
        doc_id: get_reference_token_ids(text, 2) for doc_id, text in CORPUS
    }


def test_packing_merges_partial_windows_and_keeps_duplicate_or_null_doc_ids(spark):
    corpus_df = documents(spark, [(1, "a"), (1, "a"), (1, "b"), (None, "c")])
    tokenizer = DocumentTokenizer(spark, None, 2)
    (sequence,) = packing.pack_documents(corpus_df.repartition(4), tokenizer).collect()
    assert Counter(piece.doc_id for piece in sequence.pieces) == {1: 3, None: 1}
    assert len(decode_token_ids(sequence.token_ids)) == sequence.n_tokens == 8
    assert packing.pack_documents(corpus_df.limit(0), tokenizer).isEmpty()


@pytest.mark.parametrize("count", [1, 2, 511, 512, 513, 50_000])
@pytest.mark.parametrize("symbols", [1, 2, 70_000])
def test_rans_round_trips_and_compresses_near_entropy_limit(count, symbols):
    ids = (np.random.default_rng(count).zipf(1.3, count) % symbols).astype(np.uint32)
    counts = np.bincount(ids)
    encoded = FrequencyTable.from_counts(counts).encode(ids)
    assert (FrequencyTable.from_counts(counts).decode(encoded, count) == ids).all()
    assert len(encoded) <= 1.03 * -np.log2(counts[ids] / count).sum() / 8 + 8 * (
        count // 512 + 2
    )


def write(spark, corpus_df, folder) -> TableStore:
    store = TableStore(spark, str(folder))
    token_files.write_token_files(
        corpus_df,
        DocumentTokenizer(spark, None, 1),
        store,
        5_000,
        700,
        shard_bytes=40_000,
    )
    return store


def test_token_files_round_trip_in_doc_id_order_regardless_of_partitioning(
    spark, tmp_path
):
    corpus = [(None, "no id"), *CORPUS, CORPUS[-1]]
    store = write(spark, documents(spark, corpus[::-1]), tmp_path / "a")
    token_ids = [get_reference_token_ids(text, 1) for _, text in corpus]
    expected = list(
        zip(
            accumulate(map(len, token_ids), initial=0),
            (doc_id for doc_id, _ in corpus),
            map(len, token_ids),
            token_ids,
        )
    )

    def read_sorted_rows(doc_id_range=None):
        rows = token_files.read_token_files(store, doc_id_range).collect()
        return sorted(
            (row.start, row.doc_id, row.n_tokens, decode_token_ids(row.token_ids))
            for row in rows
        )

    assert read_sorted_rows() == expected
    assert read_sorted_rows((-5, 100)) == expected[1:107]

    write(spark, documents(spark, corpus).repartition(3), tmp_path / "b")
    files_a, files_b = (
        {file.name: file.read_bytes() for file in (tmp_path / run).glob("tokens/*")}
        for run in "ab"
    )
    assert files_a == files_b and len(files_a) > 5
    assert sum(map(len, files_a.values())) < 1.5 * sum(map(len, token_ids))


def test_read_accepts_empty_table_and_raises_on_corrupt_token_file(spark, tmp_path):
    assert token_files.read_token_files(
        write(spark, documents(spark, []), tmp_path)
    ).isEmpty()
    store = write(spark, documents(spark, CORPUS[-3:]), tmp_path)
    (file,) = tmp_path.glob("tokens/*")
    # Deliberately corrupt the file by flipping a bit in its last byte.
    file.write_bytes(file.read_bytes()[:-1] + bytes([file.read_bytes()[-1] ^ 1]))
    with pytest.raises(PythonException, match="is damaged"):
        token_files.read_token_files(store).collect()
