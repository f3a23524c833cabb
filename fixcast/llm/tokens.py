"""Tokenisation with the ``tokenizers`` library, using a word cache to avoid re-encoding repeated words."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fixcast.errors import FixcastError
from fixcast.llm.buffers import iter_chunks, list_array
from fixcast.llm.columns import WHITE_SPACE

_CHUNK_BYTES = 6 * 2**20
_LIBRARY_BYTES = 8 * 2**10
_MAX_CACHED_WORD_BYTES = 48
_NO_IDS = pa.array([], pa.list_(pa.int32()))
_MARK_AFTER_LETTER = "([A-Za-zß-öø-ÿ])([.,])$"
# One word from each category that normalisers and split patterns treat differently.
_PROBE_WORDS = (
    "the",
    "New",
    "12",
    "it's,",
    "'s",
    "...",
    "(a)",
    "end.",
    "é,",
    "\u0301",
    "ΟΔΟΣ",
    "漢字",
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FixcastError(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files."
        )
    return os.path.join(folder, name)


def distribute_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a getter for the per-worker ``Encoder``. Executors do not need the file."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"], end_id)
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Encode texts to the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    Probe texts detect whether the tokenizer drops whitespace and splits off punctuation. If so, texts are encoded
    word by word, and the ids of up to ``cache_words`` frequent words are cached and looked up in bulk. Otherwise,
    whole texts are passed to the tokenizer.
    """

    def __init__(self, definition: str, end_id: int, cache_words: int = 1_000_000):
        # Spark allocates only one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._cache_words = cache_words
        self._words = pa.array([], pa.string())
        self._word_ids = _NO_IDS
        self._uses = np.zeros(0, np.int64)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

        words = [
            word for pair in itertools.product(_PROBE_WORDS, repeat=2) for word in pair
        ]
        probes = pa.array(
            [
                separator.join(["", *words, ""])
                for separator in (*WHITE_SPACE, "  ", " \n\n")
            ]
        )
        self.works_by_word = self._by_word(probes).equals(self._by_library(probes))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode non-null texts in chunks, yielding each chunk's row slice, flat token ids and per-text offsets."""
        for chunk in iter_chunks(texts, _CHUNK_BYTES):
            ids = (
                self._by_word(texts[chunk])
                if self.works_by_word
                else self._by_library(texts[chunk])
            )
            offsets = ids.offsets.to_numpy()
            yield chunk, np.insert(
                ids.values.to_numpy(), offsets[1:], self._end_id
            ), offsets + np.arange(len(offsets))
        # An idle worker would otherwise keep its peak memory while the executor runs other stages.
        pa.default_memory_pool().release_unused()

    def _by_library(self, texts: pa.Array) -> pa.Array:
        parts = [_NO_IDS]
        for chunk in iter_chunks(texts, _LIBRARY_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], _NO_IDS.type)
            )
        return pa.concat_arrays(parts)

    def _by_word(self, texts: pa.Array) -> pa.Array:
        """Encode texts by looking up each distinct word once, splitting off a trailing full stop or comma."""
        split_texts = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = split_texts.values.dictionary_encode()
        parts = pc.split_pattern(
            pc.replace_substring_regex(words.dictionary, _MARK_AFTER_LETTER, r"\1 \2"),
            " ",
        )
        word_ids = _concat_ids_by_group(self._cached(parts.values), parts)
        return _concat_ids_by_group(word_ids.take(words.indices), split_texts)

    def _cached(self, lookup_words: pa.Array) -> pa.Array:
        dict_encoded = lookup_words.dictionary_encode()
        n_cached = len(self._words)
        # Build the hash table on the lookup words and probe it with the cache, which is far larger.
        positions = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        slots = np.full(len(dict_encoded.dictionary), -1)
        slots[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = dict_encoded.dictionary.filter(slots < 0)
        slots[slots < 0] = n_cached + np.arange(len(new_words))
        words = pa.concat_arrays([self._words, new_words])
        lookup_slots = slots[dict_encoded.indices.to_numpy()]
        word_ids = pa.concat_arrays([self._word_ids, self._of_new_words(new_words)])

        counts = np.bincount(lookup_slots, minlength=len(words))
        counts[:n_cached] += self._uses
        retained = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_BYTES
        )
        if len(retained) > self._cache_words:
            retained = np.sort(
                retained[
                    np.argpartition(counts[retained], -self._cache_words)[
                        -self._cache_words :
                    ]
                ]
            )
        self._words, self._word_ids, self._uses = (
            column if len(retained) == len(words) else column.take(retained)
            for column in (words, word_ids, counts)
        )
        return word_ids.take(lookup_slots)

    def _of_new_words(self, words: pa.Array) -> pa.Array:
        """Encode cache misses, joining alphabetic words into one text if end-of-word tokens mark their boundaries."""
        is_joinable = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        joinable = words.filter(is_joinable)
        parts = [self._by_library(words.filter(~is_joinable))]
        for chunk in iter_chunks(joinable, _LIBRARY_BYTES):
            ids = self._by_library(
                pc.binary_join(
                    list_array(joinable[chunk], [0, len(joinable[chunk])]), " "
                )
            ).values
            ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
            is_aligned = len(ends) == len(joinable[chunk])
            parts.append(
                list_array(ids, np.append(0, ends))
                if is_aligned
                else self._by_library(joinable[chunk])
            )
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_joinable, kind="stable"))
        )


def _concat_ids_by_group(ids: pa.Array, groups: pa.Array) -> pa.Array:
    """Concatenate the id lists, one per element of the flattened ``groups``, into one list per group."""
    return list_array(ids.values, ids.offsets.to_numpy()[groups.offsets.to_numpy()])
