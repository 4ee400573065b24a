"""Pack documents into training sequences with bounded-space best-fit bin packing.

Each partition keeps a bounded number of windows (bins) open. A piece goes into the best-fitting window; if none has
space, the fullest is emitted and a new one is opened (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best
Is Better than First", 2001). Only the windows still open at the end of a partition are shuffled and merged.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter, itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm.tasks import map_partitions, iter_rows
from tillstone.llm.tokenization import TOKEN_ID_DTYPE, DocumentTokenizer
from tillstone.sources.scratch import materialize

# Number of partitions whose leftover windows are merged in one task. This bounds the task's memory use.
PARTITIONS_PER_MERGE = 16

_BYTES_PER_TOKEN = TOKEN_ID_DTYPE.itemsize
_SEQUENCE_IDS_PER_PARTITION = 2**32
_WINDOW_SCHEMA = """
    sequence_id bigint, is_leftover boolean, token_ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>
"""


@dataclass(frozen=True)
class Piece:
    """A contiguous slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    token_ids: bytes

    @property
    def length(self) -> int:
        return len(self.token_ids) // _BYTES_PER_TOKEN


@dataclass
class Window:
    """A sequence being packed. ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)
    is_leftover: bool = False


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int | None
) -> Iterator[Window]:
    """Pack pieces in input order with at most ``open_windows`` windows open, flagging any left open as leftovers."""
    active_windows: list[Window] = []
    remaining_capacity = attrgetter("room")
    for piece in pieces:
        best_fit_index = bisect_left(
            active_windows, piece.length, key=remaining_capacity
        )
        if best_fit_index < len(active_windows):
            window = active_windows.pop(best_fit_index)
        else:
            if len(active_windows) == open_windows:
                yield active_windows.pop(0)
            window = Window(capacity)
        window.pieces.append(piece)
        window.room -= piece.length
        if window.room:
            insort(active_windows, window, key=remaining_capacity)
        else:
            yield window
    for window in active_windows:
        window.is_leftover = True
        yield window


def _windows_to_rows(windows: Iterable[Window], first_id: int) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, first_id):
        piece_metadata, offset = [], 0
        for piece in window.pieces:
            piece_metadata.append(
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            )
            offset += piece.length
        yield sequence_id, window.is_leftover, b"".join(
            piece.token_ids for piece in window.pieces
        ), piece_metadata


def _merge_leftovers(leftover_windows: DataFrame, capacity: int) -> DataFrame:
    """Repack the leftover windows of adjacent partitions using best-fit decreasing."""

    def repack_partition(batches):
        for group, rows in groupby(iter_rows(batches), itemgetter(0)):
            # Allocate sequence ids from the unused upper half of the range of the group's first partition.
            first_id = (
                group * PARTITIONS_PER_MERGE * _SEQUENCE_IDS_PER_PARTITION
                + _SEQUENCE_IDS_PER_PARTITION // 2
            )
            yield from _windows_to_rows(
                pack_best_fit((Piece(*row[1:]) for row in rows), capacity, None),
                first_id,
            )

    group_key = F.expr(
        f"sequence_id DIV {PARTITIONS_PER_MERGE * _SEQUENCE_IDS_PER_PARTITION}"
    )
    pieces = (
        explode_pieces(leftover_windows)
        .withColumn("group", group_key)
        .repartition("group")
    )
    sorted_pieces = pieces.sortWithinPartitions(
        "group", F.desc("length"), "sequence_id", "offset"
    )
    return map_partitions(
        sorted_pieces.select("group", "doc_id", "start", "doc_tokens", "token_ids"),
        repack_partition,
        _WINDOW_SCHEMA,
    )


def pack_documents(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = 4096,
    open_windows: int = 128,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens, using each token exactly once.

    Each output row has a ``sequence_id``, ``n_tokens`` before padding, ``pieces`` (see ``explode_pieces``) and
    ``token_ids`` as little-endian 32-bit integers. Sequences are padded to ``capacity`` unless their length is a
    power of two. Only documents longer than ``capacity`` are split.

    Null or empty text produces only the end token. Each input row is a separate document, even if its id is null or
    duplicated. Other columns are ignored, and empty input gives no sequences.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be at least 1")

    def pack_partition(batches):
        pieces = (
            Piece(
                doc_id,
                start,
                len(token_ids),
                token_ids[start : start + capacity].tobytes(),
            )
            for doc_id, token_ids in tokenizer.documents(batches)
            for start in range(0, len(token_ids), capacity)
        )
        return _windows_to_rows(
            pack_best_fit(pieces, capacity, open_windows),
            TaskContext.get().partitionId() * _SEQUENCE_IDS_PER_PARTITION,
        )

    windows = materialize(
        map_partitions(
            documents.select("doc_id", "text"), pack_partition, _WINDOW_SCHEMA
        )
    )
    sequences = windows.filter("NOT is_leftover").union(
        _merge_leftovers(windows.filter("is_leftover"), capacity)
    )
    n_tokens = F.aggregate(
        "pieces.length", F.lit(0).cast("bigint"), lambda total, length: total + length
    )
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    padded_token_ids = F.rpad(
        "token_ids",
        padded_length * _BYTES_PER_TOKEN,
        F.lit(pad_id.to_bytes(_BYTES_PER_TOKEN, "little")),
    )
    return sequences.select(
        "sequence_id",
        n_tokens.alias("n_tokens"),
        "pieces",
        padded_token_ids.alias("token_ids"),
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, each with its own slice of ``token_ids``.

    A piece spans ``length`` tokens, from ``start`` in ``doc_id`` (``doc_tokens`` long) and ``offset`` in ``sequence_id``.
    """
    piece_token_ids = F.substring(
        "token_ids",
        F.col("offset") * _BYTES_PER_TOKEN + 1,
        F.col("length") * _BYTES_PER_TOKEN,
    )
    return sequences.select("sequence_id", F.inline("pieces"), "token_ids").withColumn(
        "token_ids", piece_token_ids
    )
