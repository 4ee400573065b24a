"""Format conversations as training text with a loss mask, using a reversible chat template."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm.chat_layouts import to_json_record, normalize_record
from tillstone.llm.tasks import map_partitions, apply_row_udf, iter_rows
from tillstone.operators.joins import skew_join
from tillstone.operators.ranking import number_rows
from tillstone.sources.scratch import materialize

# Conversations with more records than this are split into parts to bound the row size.
RECORDS_PER_PART = 1_000

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, the role, ``divider``, the text, ``end`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the ``<`` of any marker,
    so unescaped markers appear only as template delimiters.
    """

    start: str = "<turn>"
    divider: str = "<text>"
    end: str = "</turn>"
    trained_roles: frozenset[str] = frozenset({"assistant"})

    def __post_init__(self):
        markers = {self.start, self.divider, self.end}
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError(
                "The markers must be three different strings of the form <name>"
            )

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        names = "|".join(
            re.escape(marker[1:]) for marker in (self.start, self.divider, self.end)
        )
        return re.compile(rf"\\|<(?={names})")

    def escape(self, text: str) -> str:
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and its loss spans as (start, length) pairs in code points."""
        rendered_turns, spans, offset = [], [], 0
        for role, text in turns:
            header = self.start + self.escape(role) + self.divider
            body = self.escape(text)
            if role in self.trained_roles:
                spans.append((offset + len(header), len(body)))
            rendered_turns.append(f"{header}{body}{self.end}\n")
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), spans

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse text produced by ``render`` back into (role, text) pairs."""
        for turn in formatted.split(self.end + "\n")[:-1]:
            role, _, text = turn.removeprefix(self.start).partition(self.divider)
            yield self.unescape(role), self.unescape(text)


def turn_rows_to_records(conversations: DataFrame) -> DataFrame:
    """Convert per-turn rows (``conv_id``, ``turn``, ``role``, ``text``) to records for ``format_conversations``."""
    turns = normalize_record(to_json_record("role", "text")).turns
    return conversations.select(
        "conv_id", F.col("turn").alias("position"), turns.alias("turns")
    )


def _chunk_records(records: DataFrame, records_per_part: int) -> DataFrame:
    """Collect each ``conversation``'s sorted ``records`` into bounded chunks, numbered ``part`` of ``n_parts``."""
    sorted_records = F.sort_array(F.collect_list("record")).alias("records")
    part_counts = records.groupBy("conversation").agg(
        F.ceil(F.count("*") / records_per_part).alias("n_parts")
    )
    multipart = materialize(part_counts.filter("n_parts > 1"))
    single_part_columns = {
        "part": F.lit(0).cast("bigint"),
        "n_parts": F.lit(1).cast("bigint"),
    }
    if multipart.isEmpty():
        return (
            records.groupBy("conversation")
            .agg(sorted_records)
            .withColumns(single_part_columns)
        )
    single_part = (
        skew_join(records, multipart, "conversation", "left_anti")
        .groupBy("conversation")
        .agg(sorted_records)
    )
    numbered = number_rows(
        skew_join(records, multipart, "conversation"),
        ["conversation"],
        ["record"],
        "number",
    )
    part = F.expr(f"(number - 1) DIV {records_per_part}").alias("part")
    return single_part.withColumns(single_part_columns).unionByName(
        numbered.groupBy("conversation", part, "n_parts").agg(sorted_records)
    )


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    records_per_part: int = RECORDS_PER_PART,
) -> DataFrame:
    """Apply a chat template to records (``conv_id``, ``position``, ``turns`` from ``chat_layouts.normalize_record``).

    Returns one row per ``conv_id`` and zero-based ``part``, with ``n_parts``, ``text`` and ``loss_spans``: the
    zero-based ``start`` and the ``length`` of each assistant text. Almost all conversations fit in a single part.

    Records are ordered by position, nulls last, with ties broken by role and text. Duplicates are kept. Records
    with a null ``conv_id`` form one conversation. Null roles and texts become empty strings, and null turns are
    skipped. Other columns are ignored, and empty input returns no rows.
    """
    record = F.struct(
        F.isnull("position").alias("is_last"),
        "position",
        F.coalesce("turns", F.array()).alias("turns"),
    )
    keyed = records.select(
        F.struct("conv_id").alias("conversation"), record.alias("record")
    )
    rendered = apply_row_udf(
        lambda turns: template.render(
            (turn["role"] or "", turn["text"] or "") for turn in turns
        ),
        "struct<text: string, loss_spans: array<struct<start: bigint, length: bigint>>>",
        F.flatten("records.turns"),
    )
    parts = _chunk_records(keyed, records_per_part).withColumn("rendered", rendered)
    return parts.select("conversation.conv_id", "part", "n_parts", "rendered.*")


def compute_round_trip_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute audit digests for each ``conv_id`` by parsing its formatted text and applying its loss mask.

    ``turns_sha256`` hashes the newline-terminated role and text of all ``n_turns``. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text in the loss spans. Hashing is sequential, so each multipart conversation is streamed
    through one task in order; single-part conversations are hashed without a shuffle.
    """

    def hash_conversation(conv_id: int | None, parts: Iterable[tuple]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for _, text, spans in parts:
            formatted_chars += len(text)
            for role, content in template.parse(text):
                turns_hash.update(f"{role}\n{content}\n".encode())
                n_turns += 1
            for span in spans:
                content = template.unescape(
                    text[span["start"] : span["start"] + span["length"]]
                )
                loss_hash.update(content.encode())
                loss_chars += len(content)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def compute_digests(parts: DataFrame) -> DataFrame:
        return map_partitions(
            parts.select("conv_id", "text", "loss_spans"),
            lambda batches: (
                hash_conversation(*conversation)
                for conversation in groupby(iter_rows(batches), itemgetter(0))
            ),
            f"""conv_id {dict(formatted.dtypes)["conv_id"]}, n_turns bigint, turns_sha256 string,
                loss_chars bigint, loss_sha256 string, formatted_chars bigint""",
        )

    sorted_parts = (
        formatted.filter("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return compute_digests(formatted.filter("n_parts = 1")).union(
        compute_digests(sorted_parts)
    )
