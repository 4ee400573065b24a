"""Convert documents to token ids using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillstone.errors import ConfigurationError

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Storage format of token ids in binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

_TEXT_BYTES_AT_ONCE = 10 * 2**20
_ENCODE_BATCH_SIZE = 512
_REMEMBERED_WORDS = 2_000_000

# If encoding this text whole and word by word gives the same ids, the tokenizer is assumed to ignore whitespace.
_SPACING_PROBE = " A word,  two\twords.\r\n\n'Tis 1 23 é ?! end "


class _Encoder:
    """Tokenizer wrapper with identical output that caches ids per word when words are encoded independently."""

    def __init__(self, definition: str):
        # Avoid oversubscribing the CPU, since Spark allocates the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array(_SPACING_PROBE.split(), pa.large_string())
        self._word_ids = self._directly(self._words)
        self._is_word_wise = (
            self._word_ids.flatten()
            == self._directly(pa.array([_SPACING_PROBE])).flatten()
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if self._is_word_wise:
            words = pc.ascii_split_whitespace(texts)
            encoded = self._from_memory(words.flatten())
            offsets = encoded.offsets.take(words.offsets)
        else:
            encoded = self._directly(texts)
            offsets = encoded.offsets
        return np.split(encoded.flatten().to_numpy(), offsets.to_numpy()[1:-1])

    def _directly(self, texts: pa.Array) -> pa.LargeListArray:
        def encode_batch(start: int) -> pa.Array:
            batch = texts.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
            )

        return pa.concat_arrays(
            [
                encode_batch(start)
                for start in range(0, len(texts) or 1, _ENCODE_BATCH_SIZE)
            ]
        )

    def _from_memory(self, words: pa.Array) -> pa.LargeListArray:
        if len(self._words) > _REMEMBERED_WORDS:
            # Evict the newest cache entries, since the words seen first tend to be the most frequent.
            self._words, self._word_ids = (
                cache[: _REMEMBERED_WORDS // 2]
                for cache in (self._words, self._word_ids)
            )
        words = words.dictionary_encode()
        positions = pc.index_in(self._words, value_set=words.dictionary)
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.dictionary.take(cache_misses)
        self._word_ids = pa.concat_arrays([self._word_ids, self._directly(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_indices).take(words.indices)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return the cached encoder shared by all tasks in a Python worker."""
    return _Encoder(definition)


class DocumentTokenizer:
    """Tokenizer that appends an end-of-document id. The tokenizer file is broadcast, so only the driver needs it.

    The file defaults to ``DEFAULT_VOCABULARY`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str | None, end_id: int):
        if not tokenizer_file and "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError("Name a tokenizer file, or set TOKENIZER_DIR")
        path = Path(
            tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._definition = spark.sparkContext.broadcast(
            path.read_text(encoding="utf-8")
        )
        self.end_id = end_id

    def documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each row's ``doc_id`` and the token ids of its full ``text``, followed by ``end_id``.

        Runs inside a Spark task. Null text is treated as empty.
        """
        end_token = np.array([self.end_id], TOKEN_ID_DTYPE)
        for batch in batches:
            encoder = _get_encoder(self._definition.value)
            texts = batch["text"].cast(pa.large_string()).fill_null("")
            chunk_ids = (
                np.cumsum(pc.binary_length(texts).to_numpy()) // _TEXT_BYTES_AT_ONCE
            )
            for start, stop in pairwise(
                [*np.unique(chunk_ids, return_index=True)[1], len(texts)]
            ):
                for doc_id, ids in zip(
                    batch["doc_id"][start:stop].to_pylist(),
                    encoder.encode(texts[start:stop]),
                ):
                    yield doc_id, np.concatenate([ids, end_token], dtype=TOKEN_ID_DTYPE)
            pa.default_memory_pool().release_unused()
