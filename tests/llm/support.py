"""Synthetic documents and tokenizer helpers for the tests."""

import os
import random
from functools import cache
from pathlib import Path

from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " two\nWORDS ",
    "a b c\x1cd\x85e ́ é ΟΔΟΣ İ ß",
    "🌊 漢字 \0 it's 'll 1234 ... <|endoftext|>x <|ENDOFTEXT|>",
    "x" * 3_000,
]


def prose(
    seed: int,
    words: int,
    syllables: str = "ba de fi go hu ja ke li mo nu pa re si to vu",
) -> str:
    """Generate text with the given number of words, each built from random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(words)
    )


def documents(spark, rows, id_column: str = "doc_id", text_column: str = "text"):
    """Create a DataFrame from (ID, text) pairs, with extra columns that collide with names the operators use."""
    df = spark.createDataFrame(list(rows), f"{id_column} bigint, {text_column} string")
    colliding_columns = "id tie key row node label weight score start size shard fingerprint token_ids payload item".split()
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in colliding_columns))


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def get_reference_token_ids(
    text: str | None, end_id: int, path: str | None = None
) -> list[int]:
    """Encode the full text directly with the tokenizer and append ``end_id``."""
    return [
        *_tokenizer(path or get_tokenizer_path())
        .encode(text or "", add_special_tokens=False)
        .ids,
        end_id,
    ]
