"""Tokenize text with a tokenizer file from the ``tokenizers`` library."""

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from riskloom.llm.arrays import (
    ID_TYPE,
    to_binary_column,
    flatten_column,
    lengths_to_offsets,
    mix_hash64,
    slice_batches,
)
from riskloom.llm.workers import get_or_build

# A cache key packs a word's bytes and length into three 64-bit parts. Words that fill the key always miss the cache.
KEY_PARTS = 3
MAX_WORD_BYTES = 8 * KEY_PARTS - 1
# Bit masks that select the word's bytes, indexed by key part and word length.
PART_MASKS = (
    (0xFF * np.tri(MAX_WORD_BYTES + 1, k=-1, dtype=np.uint8)).view("<u8").T.copy()
)
SLOT_BITS = 23
ID_BYTES_PER_WORD = 24

# End-of-sequence token id appended to every document.
END_ID = 2
# Limit the batch size, since encoding uses roughly 20x the memory of its input text.
ENCODE_BYTES = 1 << 19
LATIN_END = 0x250
# UTF-8 lead bytes of the non-ASCII whitespace characters.
WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
PROBE_WORDS = (
    "It's",
    " 12",
    " Äpfel",
    ",\n\n ",
    " (or",
    " so)",
    " in",
    " the",
    " 'end'",
    " e",
    ".g",
    ". ",
)
PROBE_LETTERS = ("Unheardof", " the", " Äpfelßaft", " déjàVU", " x")


def _keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    padded = np.pad(data, (0, 8 * KEY_PARTS))
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    keys = np.array(
        [
            uint64_windows[8 * part :][starts] & masks[lengths]
            for part, masks in enumerate(PART_MASKS)
        ]
    )
    keys[-1] |= lengths.view(np.uint64) << 56
    return keys


class WordCache:
    """Token id cache for about ``capacity`` words at 60 bytes each, cleared when full.

    On a hash collision the latest word overwrites the slot. Hits are verified against the word's bytes.
    """

    def __init__(self, capacity: int = 1_500_000):
        self._capacity = capacity
        self._clear(0, 0)

    def _clear(self, extra_words: int, extra_bytes: int) -> None:
        self._slots = np.zeros(1 << SLOT_BITS, np.int32)
        self._keys = np.zeros((KEY_PARTS, self._capacity + extra_words + 1), np.uint64)
        self._offsets = np.zeros(self._capacity + extra_words + 2, np.int64)
        self._id_bytes = np.zeros(
            ID_BYTES_PER_WORD * self._capacity + extra_bytes, np.uint8
        )
        # Entry 0 is reserved for the empty word; unused slots point to it.
        self._size = 1

    def _append(
        self, keys: np.ndarray, slots: np.ndarray, encoded: Sequence[Sequence[int]]
    ) -> None:
        start, self._size = self._size, self._size + len(encoded)
        offsets = (
            self._offsets[start]
            + lengths_to_offsets(list(map(len, encoded))) * ID_TYPE.itemsize
        )
        self._offsets[start : self._size + 1], self._keys[:, start : self._size] = (
            offsets,
            keys,
        )
        self._id_bytes[offsets[0] : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), ID_TYPE
        ).view(np.uint8)
        self._slots[slots] = np.arange(start, self._size)

    def ids_of(
        self,
        data: np.ndarray,
        boundaries: np.ndarray,
        encode: Callable[[bytes], Sequence[int]],
    ) -> pa.Array:
        """Return each word's token ids as a binary value, calling ``encode`` for each distinct uncached word."""
        lengths = np.minimum(np.diff(boundaries), MAX_WORD_BYTES)
        keys = _keys(data, boundaries[:-1], lengths)
        slots = (
            mix_hash64(keys[0] ^ mix_hash64(keys[1] ^ keys[2])) >> (64 - SLOT_BITS)
        ).view(np.int64)

        entries = self._slots[slots].astype(np.intp)
        is_miss = lengths == MAX_WORD_BYTES
        for cached_part, lookup_part in zip(self._keys, keys):
            is_miss |= cached_part[entries] != lookup_part
        miss_indices = np.flatnonzero(is_miss)
        words = (
            to_binary_column(data, boundaries).take(miss_indices).dictionary_encode()
        )
        encoded = list(map(encode, words.dictionary.to_numpy(zero_copy_only=False)))
        n_bytes = sum(map(len, encoded)) * ID_TYPE.itemsize
        if self._size + len(encoded) > self._keys.shape[1] or self._offsets[
            self._size
        ] + n_bytes > len(self._id_bytes):
            self._clear(
                len(lengths),
                n_bytes + int(np.diff(self._offsets[: self._size + 1])[entries].sum()),
            )
            return self.ids_of(data, boundaries, encode)

        unique_indices = np.empty(len(encoded), np.intp)
        unique_indices[words.indices.to_numpy()] = miss_indices
        entries[miss_indices] = self._size + words.indices.to_numpy()
        self._append(keys[:, unique_indices], slots[unique_indices], encoded)
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._id_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), self._size, buffers).take(
            entries
        )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class _WordTokenizer:
    """Tokenizer wrapper that uses probe strings to detect where text can be split without changing its token ids."""

    def __init__(self, tokenizer_json: str, special_tokens: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = not special_tokens
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self.cache = WordCache()

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        can_split = self._encode("".join(PROBE_WORDS)) == sum(
            map(self._encode, PROBE_WORDS), ()
        )
        can_split &= not any(
            token.rstrip or token.content.isalpha() or set(token.content) & set(" .,")
            for token in added_tokens
        )
        # Per-byte lookup tables: whether text can be split at a preceding space, or at a following period or comma.
        self.opens_word = (np.arange(256) > ord(" ")) & can_split
        self.opens_word[
            [*WIDE_SPACE_LEADS, *(token.content.encode()[0] for token in added_tokens)]
        ] = False
        self.closes_word = (
            np.array([bytes([byte]).isalpha() for byte in range(256)]) & can_split
        )

        # Latin letters are normalised independently, so a translation table can preprocess such words for the model.
        normalized = {
            code: self._prepare(chr(code))
            for code in range(LATIN_END)
            if chr(code).isalpha() or code == ord(" ")
        }
        self._forms = {
            code: "".join(parts)
            for code, parts in normalized.items()
            if len(parts) <= 1
        }
        letters = "".join(chr(code) for code in self._forms if code != ord(" "))
        use_fast_path = can_split and all(
            self._encode(word) == self._encode_letters(word) for word in PROBE_LETTERS
        )
        self._is_letters = re.compile(
            f" ?[{letters}]+" if use_fast_path else "(?!)"
        ).fullmatch

    def _prepare(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _encode(self, text: str) -> tuple[int, ...]:
        return tuple(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_letters(self, word: str) -> tuple[int, ...]:
        return tuple([token.id for token in self._merge(word.translate(self._forms))])

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        text = word.decode("utf-8", "replace")
        return (
            self._encode_letters(text) if self._is_letters(text) else self._encode(text)
        )


class Encoder:
    """Broadcast tokenizer for Spark tasks that caches the token ids of each distinct word.

    Most tokenizers pre-tokenize before a space and between a letter and a period or comma, so encoding those words
    separately gives the same ids. Other tokenizers are detected with a probe and fall back to encoding whole texts.

    If ``special_tokens`` is false, special token strings in the input are treated as plain text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int | None,
        special_tokens: bool = True,
    ):
        self._definition = spark.sparkContext.broadcast(
            (Path(path).read_text(encoding="utf-8"), special_tokens)
        )
        self._end = b"" if end_id is None else np.array([end_id], ID_TYPE).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, plus ``end_id`` if set, as a binary value. Nulls are treated as empty text."""
        tokenizer = get_or_build(
            self._definition, lambda definition: _WordTokenizer(*definition)
        )
        data, text_offsets = flatten_column(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = tokenizer.opens_word[data[spaces + 1]]
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[before_punctuation + 1] = tokenizer.closes_word[
            data[before_punctuation]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = flatten_column(
            tokenizer.cache.ids_of(data, boundaries, tokenizer.encode_word), ID_TYPE
        )
        encoded_texts = to_binary_column(
            ids, word_offsets[np.searchsorted(boundaries, text_offsets)]
        )
        return pc.binary_join_element_wise(encoded_texts, self._end, b"")


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenize each document without a shuffle, returning ``doc_id`` and ``ids``.

    ``ids`` holds the full text's token ids followed by ``end_id``, as little-endian unsigned 32-bit integers.
    Null or empty text yields only ``end_id``.
    """
    encoder = Encoder(documents.sparkSession, tokenizer_path, end_id)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
            )

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )
