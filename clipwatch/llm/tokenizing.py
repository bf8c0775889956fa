"""Tokenize text using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clipwatch.llm.batches import RaggedArray, map_texts, cache_per_worker
from clipwatch.llm.words import WordCache

_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's  42 o'clock,\n\nÉva said:\t'go on!' \n "


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def vocabulary_size(tokenizer_path: str) -> int:
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids``: token ids followed by ``end_id``, as little-endian 32-bit integers."""
    encode = build_batch_tokenizer(docs.sparkSession, tokenizer_path, end_id, "<u4")
    return map_texts(
        docs, lambda texts: {"ids": encode(texts).to_binary()}, "ids BINARY"
    )


def build_batch_tokenizer(
    spark: SparkSession, tokenizer_path: str, end_id: int, dtype: str
) -> Callable[[pa.Array], RaggedArray]:
    """Return an executor-side function that tokenizes a batch of texts and appends ``end_id`` to each.

    Each distinct word is tokenized once per worker and cached, which is many times faster than tokenizing full texts.
    Raises ``ValueError`` if this would change the output because the tokenizer's tokens span word boundaries.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = _load_tokenizer(definition)
    probe = _PROBE_TEXT + "".join(
        token.content + _PROBE_TEXT
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe_ids = _build_word_encoder(tokenizer, dtype)(
        pa.array([probe.encode()])
    ).values.tolist()
    if probe_ids != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(
            f"The tokenizer {tokenizer_path} does not encode texts word by word"
        )
    get_encoder = cache_per_worker(
        spark,
        lambda serialized: _build_word_encoder(_load_tokenizer(serialized), dtype),
        definition,
    )

    def encode(texts: pa.Array) -> RaggedArray:
        ids = get_encoder()(texts)
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )

    return encode


def _load_tokenizer(definition: str) -> Tokenizer:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_word_encoder(tokenizer: Tokenizer, dtype: str) -> WordCache:
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True

    def encode_separately(texts: list[str]) -> RaggedArray:
        encodings = (
            tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in _iter_text_batches(texts)
        )
        return RaggedArray.of_lists(
            [encoding.ids for encoding in chain.from_iterable(encodings)], dtype
        )

    def encode_concatenated(words: list[str]) -> RaggedArray:
        """Encode alphabetic words as concatenated text, which is twice as fast, and split at end-of-word tokens."""
        ids = encode_separately(
            ["".join(batch) for batch in _iter_text_batches(words)]
        ).values
        word_ends = np.flatnonzero(is_word_end[ids]) + 1
        return (
            RaggedArray(ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else encode_separately(words)
        )

    def encode(words: list[str]) -> RaggedArray:
        is_alpha = np.array(
            [word[0] == " " and word[1:].isalpha() for word in words], bool
        )
        alpha_words, other_words = (
            list(compress(words, mask.tolist())) for mask in (is_alpha, ~is_alpha)
        )
        return RaggedArray.interleaved(
            is_alpha, encode_concatenated(alpha_words), encode_separately(other_words)
        )

    # Counting end-of-word tokens is safe only if every word gets one, regardless of its final byte.
    marks_every_word = suffix and all(
        byte + suffix in vocabulary for byte in ByteLevel.alphabet()
    )
    return WordCache(encode if marks_every_word else encode_separately, dtype)


def _iter_text_batches(texts: list[str]) -> Iterator[list[str]]:
    return (
        texts[start : start + _WORDS_PER_CALL]
        for start in range(0, len(texts), _WORDS_PER_CALL)
    )
