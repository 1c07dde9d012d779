"""Tokenization with caching, so that each distinct word is encoded only once.

A byte-level tokenizer never emits a token that crosses from a non-whitespace character to
whitespace, or from a letter to punctuation. Texts are split into chunks at these boundaries, and
each worker caches the token ids of the chunks it has seen.
"""

import json
import os
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import batched, compress
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from alsoliked.llm.ragged import Ragged
from alsoliked.llm.words import compute_fingerprints
from alsoliked.sources import files

MAX_REMEMBERED_CHUNKS = 1 << 21
MAX_CACHED_IDS = 1 << 23

_CHUNKS_PER_BATCH = 256

# Split pattern used by tokenizers that add an end-of-word suffix and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Byte-level vocabulary symbols for space and line feed.
_WHITESPACE_MARKERS = ("Ġ", "Ċ")

_PUNCTUATION = ".,:;!?"

EncodeChunks = Callable[[list[str]], Ragged]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder.rstrip('/')}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON definition from a local path or any URI that Spark supports."""
    return (
        files.read_text(spark, path)
        if urlparse(path).scheme
        else Path(path).read_text("utf-8")
    )


def make_text_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[pa.Array], Ragged]:
    """Return an executor-side function that encodes with ``tokenizers`` and appends ``end_id``."""
    definition = spark.sparkContext.broadcast(read_tokenizer(spark, path))
    return (
        lambda texts: library_encoder(definition.value)
        .encode(texts)
        .each_ending_in(end_id)
    )


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> "ChunkEncoder":
    """Return a tokenizer's per-process encoder, without truncation, padding or special tokens."""
    backend = _LibraryEncoder(definition)
    can_split = supports_chunking(json.loads(definition))
    return ChunkEncoder(
        backend.encode_chunks if can_split else backend.encode_each, can_split
    )


def supports_chunking(config: dict) -> bool:
    """Return whether a tokenizer is known to produce the same ids for chunked and whole texts."""
    safe_steps = [{"type": kind} for kind in ("NFC", "NFD", "Lowercase")]
    safe_steps.append({"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "})
    splitters = (
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
        {"pattern": {"Regex": _WORD_PATTERN}, "behavior": "Removed", "invert": True},
    )
    first_split = next(
        iter(_get_stage_steps(config.get("pre_tokenizer"), "pretokenizers")), {}
    )
    return (
        all(
            step in safe_steps
            for step in _get_stage_steps(config.get("normalizer"), "normalizers")
        )
        and any(first_split | splitter == first_split for splitter in splitters)
        and not config["model"].get("dropout")
        and not any(
            token["rstrip"] or set(token["content"]) & set(f" \n{_PUNCTUATION}")
            for token in config.get("added_tokens", [])
        )
    )


class ChunkEncoder:
    """Encodes texts by tokenizing their distinct chunks, backed by a bounded cache."""

    def __init__(self, encode_chunks: EncodeChunks, can_split: bool) -> None:
        self._encode_chunks = encode_chunks
        self._can_cut = can_split
        self._memory = _ChunkCache()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Null texts yield empty sequences."""
        if not self._can_cut:
            return self._encode_chunks(texts.fill_null("").to_pylist())
        utf8 = Ragged.from_strings(texts)
        is_boundary = np.zeros(len(utf8.values) + 1, dtype=bool)
        is_boundary[1:-1] = _build_split_table()[
            utf8.values[:-1].astype(np.uint16) << 8 | utf8.values[1:]
        ]
        is_boundary[utf8.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = Ragged(utf8.values, boundaries).to_binary().dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices.to_numpy())
        return ids.joined(np.searchsorted(boundaries, utf8.offsets))

    def _ids_of(self, chunks: pa.Array) -> Ragged:
        keys = compute_fingerprints(chunks)
        is_cached, cached_ids = self._memory.recall(keys)
        new_chunks = chunks.filter(~is_cached).cast(pa.large_string())
        new_ids = self._encode_chunks(
            new_chunks.to_numpy(zero_copy_only=False).tolist()
        )
        if not self._memory.store(keys[:, ~is_cached], new_ids):
            self._memory = _ChunkCache()
        return Ragged.interleaved(is_cached, cached_ids, new_ids)


class _ChunkCache:
    """Caches token ids by 128-bit chunk fingerprint, with binary search on the high 64 bits."""

    def __init__(self) -> None:
        # A max-value sentinel keeps every binary search result in bounds.
        self._sorted_high = np.array([np.iinfo(np.uint64).max])
        self._sorted_slots = np.zeros(1, dtype=np.int32)
        self._low = np.zeros(MAX_REMEMBERED_CHUNKS, dtype=np.uint64)
        self._ids = Ragged(
            np.zeros(MAX_CACHED_IDS, dtype=np.int32),
            np.zeros(MAX_REMEMBERED_CHUNKS + 1, dtype=np.int32),
        )

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, Ragged]:
        """Return a mask of cache hits and the token ids for those hits."""
        high, low = keys
        order = np.argsort(high)
        positions = np.empty_like(order)
        positions[order] = np.searchsorted(self._sorted_high, high[order])
        slots = self._sorted_slots[positions]
        is_cached = (self._sorted_high[positions] == high) & (self._low[slots] == low)
        return is_cached, self._ids.take(slots[is_cached])

    def store(self, keys: np.ndarray, ids: Ragged) -> bool:
        """Cache new chunks. Return ``False`` without storing any if they do not all fit."""
        (high, low), next_slot = keys, len(self._sorted_high)
        slots = next_slot + np.arange(len(ids))
        start = int(self._ids.offsets[next_slot])
        if next_slot + len(ids) > len(self._low) or start + len(ids.values) > len(
            self._ids.values
        ):
            return False
        self._low[slots] = low
        self._ids.offsets[slots + 1] = start + ids.offsets[1:]
        self._ids.values[start : start + len(ids.values)] = ids.values
        order = np.argsort(high)
        insert_positions = np.searchsorted(self._sorted_high, high[order])
        self._sorted_high = np.insert(self._sorted_high, insert_positions, high[order])
        self._sorted_slots = np.insert(
            self._sorted_slots, insert_positions, slots[order]
        )
        return True


class _LibraryEncoder:
    """Encodes chunks with the ``tokenizers`` library."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

        vocabulary = self._tokenizer.get_vocab()
        self._word_end = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._marks_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._marks_word[list(vocabulary.values())] = [
            (
                token.endswith(self._word_end)
                if self._word_end
                else token.startswith(_WHITESPACE_MARKERS)
            )
            for token in vocabulary
        ]

    def encode_each(self, texts: list[str]) -> Ragged:
        """Encode each text independently."""
        batches = batched(texts, _CHUNKS_PER_BATCH)
        return Ragged.from_lists([ids for batch in batches for ids in self._ids(batch)])

    def encode_chunks(self, chunks: list[str]) -> Ragged:
        """Encode chunks, joining alphabetic words into one text to halve the tokenizer's work."""
        is_word = np.array(
            [chunk[0] in " \n" and chunk[1:].isalpha() for chunk in chunks], bool
        )
        word_ids = map(
            self._encode_words, batched(compress(chunks, is_word), _CHUNKS_PER_BATCH)
        )
        other_ids = self.encode_each(list(compress(chunks, ~is_word)))
        return Ragged.interleaved(is_word, Ragged.concatenated(word_ids), other_ids)

    def _encode_words(self, words: tuple[str, ...]) -> Ragged:
        ids = np.array(self._ids(["".join(words)])[0], dtype=np.int32)
        bounds = np.flatnonzero(self._marks_word[ids])
        if len(bounds) != len(words):
            # Normalization split a word, so the boundaries no longer align with the input words.
            return self.encode_each(list(words))
        offsets = (
            np.append(0, bounds + 1) if self._word_end else np.append(bounds, len(ids))
        )
        return Ragged(ids, offsets)

    def _ids(self, texts) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


@lru_cache(maxsize=1)
def _build_split_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that form a chunk boundary."""
    # U+3000 is the highest Unicode whitespace code point.
    whitespace_end_bytes = [
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    ]
    table = np.zeros((256, 256), dtype=bool)
    table[:, list(b" \n")] = True
    table[whitespace_end_bytes] = False
    table[np.ix_(list(string.ascii_letters.encode()), list(_PUNCTUATION.encode()))] = (
        True
    )
    return table.ravel()


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []
