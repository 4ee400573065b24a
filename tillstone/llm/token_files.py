"""Store token ids in compressed files whose blocks can be decoded in parallel.

A file consists of ``MAGIC`` followed by frames, each with an 8-byte length, a CRC-32 and a payload. Integers are
little-endian. The first frame is the frequency table shared by all blocks in the file. Each later frame is a block of
whole documents: ``_BLOCK_HEADER``, a zlib-compressed index with one ``_DOCUMENT_DTYPE`` entry per document, and the
token ids encoded by ``rans``.

The manifest has one checkpoint per block, recording its location, document id range and global token offset.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyarrow import NativeFile
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstone.llm.rans import FrequencyTable
from tillstone.llm.shards import CorruptFileError, DraftFile, Shards
from tillstone.llm.tasks import map_partitions, iter_rows
from tillstone.llm.tokenization import DocumentTokenizer
from tillstone.parallel import repartition_for_parallelism
from tillstone.sources.file_access import open_file
from tillstone.sources.scratch import materialize, scratch_scope
from tillstone.sources.store import Replace, TableStore

MANIFEST_TABLE = "token_checkpoints"
MAGIC = b"TOKRANS1"

_DATA_DIR = "tokens"
_FRAME_HEADER = struct.Struct("<QI")
# The size of the compressed document index, and the CRC-32 of the block's token ids.
_BLOCK_HEADER = struct.Struct("<II")
_DOCUMENT_DTYPE = np.dtype([("has_id", "?"), ("doc_id", "<i8"), ("n_tokens", "<i8")])
_FREQUENCY_DTYPE = np.dtype("<u4")

_CHECKPOINT_SCHEMA = """
    file_name string, shard int, offset bigint, start bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint
"""

Document = tuple[int | None, np.ndarray]


def _encode_frame(payload: bytes) -> bytes:
    return _FRAME_HEADER.pack(len(payload), zlib.crc32(payload)) + payload


def _read_frame(file: NativeFile, offset: int) -> bytes:
    file.seek(offset)
    size, checksum = _FRAME_HEADER.unpack(file.read(_FRAME_HEADER.size))
    if size > file.size() or zlib.crc32(payload := file.read(size)) != checksum:
        raise ValueError(f"the frame at byte {offset} does not match its checksum")
    return payload


def _encode_block(documents: Sequence[Document], table: FrequencyTable) -> bytes:
    entries = np.array(
        [(doc_id is not None, doc_id or 0, len(ids)) for doc_id, ids in documents],
        _DOCUMENT_DTYPE,
    )
    index = zlib.compress(entries.tobytes())
    ids = np.concatenate([ids for _, ids in documents])
    return _BLOCK_HEADER.pack(len(index), zlib.crc32(ids)) + index + table.encode(ids)


def _decode_block(block: bytes, table: FrequencyTable) -> Iterator[Document]:
    index_size, checksum = _BLOCK_HEADER.unpack_from(block)
    index_end = _BLOCK_HEADER.size + index_size
    entries = np.frombuffer(
        zlib.decompress(block[_BLOCK_HEADER.size : index_end]), _DOCUMENT_DTYPE
    )
    end_offsets = np.cumsum(entries["n_tokens"])
    ids = table.decode(block[index_end:], int(end_offsets[-1]))
    if zlib.crc32(ids) != checksum:
        raise ValueError("a block's ids do not match their checksum")
    return zip(
        (doc_id if has_id else None for has_id, doc_id, _ in entries.tolist()),
        np.split(ids, end_offsets[:-1]),
    )


def _batch_documents(
    documents: Iterable[Document], target_tokens: int
) -> Iterator[list[Document]]:
    """Yield batches of consecutive documents, flushing each batch once it reaches ``target_tokens``."""
    batch, n_tokens = [], 0
    for document in documents:
        batch.append(document)
        n_tokens += len(document[1])
        if n_tokens >= target_tokens:
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch


def _build_frequency_table(blocks: Iterable[Sequence[Document]]) -> FrequencyTable:
    counts = np.zeros(0, np.int64)
    for block in blocks:
        previous_counts = counts
        counts = np.bincount(
            np.concatenate([ids for _, ids in block]), minlength=len(counts)
        )
        counts[: len(previous_counts)] += previous_counts
    return FrequencyTable.from_counts(counts)


def _write_shard(
    documents: Iterable[Document], folder: str, file_tokens: int, block_tokens: int
) -> Iterator[tuple]:
    """Write one shard and yield its checkpoints, with ``start`` as a shard-relative token offset."""
    shard = TaskContext.get().partitionId()
    token_offset = 0
    for file_number, file_docs in enumerate(_batch_documents(documents, file_tokens)):
        table, checkpoints = (
            _build_frequency_table(_batch_documents(file_docs, block_tokens)),
            [],
        )
        with DraftFile(folder, shard, file_number, ".rans") as file:
            file.write(
                MAGIC
                + _encode_frame(
                    zlib.compress(table.frequencies.astype(_FREQUENCY_DTYPE).tobytes())
                )
            )
            for block in _batch_documents(file_docs, block_tokens):
                n_tokens = sum(len(ids) for _, ids in block)
                checkpoints.append(
                    (
                        shard,
                        file.size,
                        token_offset,
                        n_tokens,
                        block[0][0],
                        block[-1][0],
                    )
                )
                file.write(_encode_frame(_encode_block(block, table)))
                token_offset += n_tokens
        file_docs.clear()
        yield from ((file.name, *checkpoint) for checkpoint in checkpoints)


def write_token_files(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    store: TableStore,
    file_tokens: int = 2**24,
    block_tokens: int = 2**20,
    shard_bytes: int | None = None,
) -> None:
    """Tokenize documents (``doc_id``, ``text``), write them in ascending ``doc_id`` order and replace the manifest.

    The text is shuffled once and tokenized once. Each task buffers one file's token ids, about ``file_tokens``, to
    count their frequencies. A block is flushed at a document boundary once it reaches ``block_tokens``.

    Null or empty text produces only the end-of-document id. Every row is written: null ids sort first, and duplicate
    ids are ordered by text hash. Other columns are ignored. Empty input produces no files.
    """
    keyed_docs = documents.select(
        F.col("doc_id").cast("bigint").alias("id"),
        F.xxhash64("text").alias("tie"),
        "text",
    )
    folder = (store.root / _DATA_DIR).qualified()

    def write_partition(batches):
        return _write_shard(
            tokenizer.documents(batches), folder, file_tokens, block_tokens
        )

    with scratch_scope():
        row_size = (
            F.coalesce(F.octet_length("text"), F.lit(0)) + _DOCUMENT_DTYPE.itemsize
        )
        shards = Shards.balanced(
            materialize(keyed_docs.select("id", "tie", row_size.alias("size"))),
            shard_bytes,
        )
        sorted_docs = shards.sort(keyed_docs).selectExpr("id AS doc_id", "text")
        checkpoints = materialize(
            map_partitions(sorted_docs, write_partition, _CHECKPOINT_SCHEMA)
        )
        # Aggregate first so the unpartitioned window processes only one row per shard.
        totals = checkpoints.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
        offsets = totals.select(
            "shard",
            (F.sum("total").over(Window.orderBy("shard")) - totals.total).alias(
                "earlier"
            ),
        )
        manifest = checkpoints.join(offsets, "shard").withColumn(
            "start", F.col("start") + F.col("earlier")
        )
        store.commit({MANIFEST_TABLE: Replace(manifest.drop("earlier"))})


def _read_blocks(
    url: str, checkpoints: Iterable[tuple[str, int, int]]
) -> Iterator[tuple]:
    with open_file(url) as file:
        try:
            if file.read(len(MAGIC)) != MAGIC:
                raise ValueError("it is not a token file")
            table = FrequencyTable(
                np.frombuffer(
                    zlib.decompress(_read_frame(file, len(MAGIC))), _FREQUENCY_DTYPE
                )
            )
            for _, byte_offset, token_offset in checkpoints:
                for doc_id, ids in _decode_block(_read_frame(file, byte_offset), table):
                    yield doc_id, token_offset, len(ids), ids.tobytes()
                    token_offset += len(ids)
        except (ValueError, struct.error, zlib.error) as error:
            raise CorruptFileError(f"{url} is damaged: {error}") from error


def read_token_files(
    store: TableStore, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document: ``doc_id``, global token offset (``start``), ``n_tokens`` and ``token_ids``.

    Token ids are little-endian 32-bit integers. If an inclusive ``doc_id_range`` is given, only the blocks that
    overlap it are read. Reading fails if a block is missing, truncated or corrupt.
    """
    folder = (store.root / _DATA_DIR).qualified()
    checkpoints = store.read(MANIFEST_TABLE)

    def read_partition(batches):
        for file_name, file_checkpoints in groupby(iter_rows(batches), itemgetter(0)):
            yield from _read_blocks(f"{folder}/{file_name}", file_checkpoints)

    if doc_id_range:
        within_upper_bound = F.isnull("first_doc_id") | (
            F.col("first_doc_id") <= doc_id_range[1]
        )
        checkpoints = checkpoints.filter(
            within_upper_bound & (F.col("last_doc_id") >= doc_id_range[0])
        )
    key_cols = ["file_name", "offset"]
    blocks = repartition_for_parallelism(
        checkpoints.select(*key_cols, "start"), key_cols
    ).sortWithinPartitions(key_cols)
    documents = map_partitions(
        blocks,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
    )
    return (
        documents.filter(F.col("doc_id").between(*doc_id_range))
        if doc_id_range
        else documents
    )
