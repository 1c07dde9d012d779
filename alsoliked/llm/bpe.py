"""Byte-level BPE encoding and decoding, with merges vectorized across words in NumPy."""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from alsoliked.llm.batches import map_column
from alsoliked.llm.ragged import Ragged, lengths_to_offsets, run_start_mask
from alsoliked.llm.tokenizing import ChunkEncoder, supports_chunking, read_tokenizer

# The byte-level pre-tokenization regex. Merges never cross the resulting word boundaries.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class BytePairCodec:
    """Column functions for the byte-level BPE tokenizer in a ``tokenizer.json`` file.

    Output matches the ``tokenizers`` library without special-token insertion, truncation or padding.
    Rows are processed independently, so duplicate rows and other columns do not affect the result.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = read_tokenizer(spark, path)
        _validate_byte_level_config(json.loads(definition))
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, mapping special tokens to their ids. Null yields no tokens."""
        definition = self._definition
        return map_column(
            text,
            lambda texts: load_model(definition.value).encode(texts).to_arrow(),
            "array<int>",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        definition = self._definition
        return map_column(
            ids,
            lambda rows: load_model(definition.value).decode(Ragged.from_arrow(rows)),
            "string",
        )


class MergeTable:
    """Ranked BPE merge rules, looked up by binary search over sorted pair keys."""

    def __init__(self, merges: np.ndarray) -> None:
        """Build the table from rows of (left, right, merged) symbols in rank order."""
        left, right, self._merged = merges.astype(np.int64).reshape(-1, 3).T
        self._no_merge = len(self._merged)
        # A maximal sentinel key keeps every search result in bounds.
        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = keys[self._ranks]

    def apply(self, words: Ragged) -> Ragged:
        """Merge the symbols of non-empty words until no merge applies.

        Each iteration merges all occurrences of each word's lowest-ranked pair. Only pairs
        adjacent to a merge are looked up again, and finished words are removed from the array.
        """
        symbols = words.values.astype(np.int64)
        word_ids = words.owners
        ranks = self._ranks_at(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            starts = np.flatnonzero(run_start_mask(word_ids))
            lengths = np.diff(starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks != self._no_merge
            finished.append((symbols[~is_active], word_ids[~is_active]))

            merge_indices = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_indices] = self._merged[ranks[merge_indices]]
            is_active[merge_indices + 1] = False
            is_stale = np.zeros(len(symbols), dtype=bool)
            is_stale[merge_indices] = is_stale[merge_indices - 1] = True
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale_indices = np.flatnonzero(is_stale[is_active])
            ranks[stale_indices] = self._ranks_at(symbols, word_ids, stale_indices)

        symbols, word_ids = map(np.concatenate, zip(*finished, strict=True))
        ordered_symbols = symbols[np.argsort(word_ids, kind="stable")].astype(np.int32)
        return Ragged(
            ordered_symbols,
            lengths_to_offsets(np.bincount(word_ids, minlength=len(words))),
        )

    def _ranks_at(
        self, symbols: np.ndarray, word_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = symbols[left] << 32 | symbols[right]
        indices = np.searchsorted(self._keys, keys)
        is_merge = (
            (self._keys[indices] == keys)
            & (word_ids[left] == word_ids[right])
            & (left != right)
        )
        return np.where(is_merge, self._ranks[indices], self._no_merge)


class BytePairModel:
    """Worker-side lookup tables for one tokenizer."""

    def __init__(self, config: dict) -> None:
        vocabulary = config["model"]["vocab"]
        alphabet = _bytes_to_unicode()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeTable(np.array(merges))
        self._byte_symbols = np.array([vocabulary[char] for char in alphabet])
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        # Regex engines disagree on which recent Unicode characters are letters, so use the engine
        # that tokenizer files are written for.
        self._splitter = Split(Regex(_WORD_PATTERN), "isolated")
        self._chunks = ChunkEncoder(self._encode_chunks, supports_chunking(config))

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        token_to_id = vocabulary | self._special
        token_bytes = [b""] * (max(token_to_id.values()) + 1)
        for token, token_id in token_to_id.items():
            in_alphabet = set(token) <= char_to_byte.keys()
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if in_alphabet else token.encode()
            )
        self._spellings = Ragged.from_lists(token_bytes, np.uint8)
        flat_bytes = self._spellings.values
        is_same_token = ~run_start_mask(self._spellings.owners)[1:]
        self._can_join = np.zeros((256, 256), dtype=bool)
        self._can_join[
            flat_bytes[:-1][is_same_token], flat_bytes[1:][is_same_token]
        ] = True

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids."""
        return self._chunks.encode(texts)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each sequence of token ids to text."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self._spellings)))
        text_bytes = self._spellings.take(ids.values).joined(ids.offsets)
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in text_bytes],
            pa.string(),
        )

    def _encode_chunks(self, chunks: list[str]) -> Ragged:
        # Special tokens get the lowest indices. They are split out first, so no regular word collides.
        word_to_index = {token: index for index, token in enumerate(self._special)}
        get_or_add = word_to_index.setdefault
        word_indices = Ragged.from_lists(
            [
                [get_or_add(word, len(word_to_index)) for word in self._words(chunk)]
                for chunk in chunks
            ]
        )
        words = Ragged.from_strings(
            pa.array(list(word_to_index)[len(self._special) :], pa.string())
        )
        merged = self._merged(words)
        special = Ragged.from_lists([[token_id] for token_id in self._special.values()])
        return (
            Ragged.concatenated([special, merged])
            .take(word_indices.values)
            .joined(word_indices.offsets)
        )

    def _merged(self, words: Ragged) -> Ragged:
        # Bytes that are never adjacent within a token cannot merge. Splitting between them avoids
        # thousands of full passes over very long words, such as encoded data.
        split_points = 1 + np.flatnonzero(
            ~self._can_join[words.values[:-1], words.values[1:]]
        )
        segment_offsets = np.union1d(words.offsets, split_points)
        segments = self._merges.apply(
            Ragged(self._byte_symbols[words.values], segment_offsets)
        )
        return segments.joined(np.searchsorted(segment_offsets, words.offsets))

    def _words(self, chunk: str) -> list[str]:
        words = []
        for part in self._special_pattern.split(chunk):
            if part in self._special:
                words.append(part)
            elif part:
                words += [word for word, _ in self._splitter.pre_tokenize_str(part)]
        return words


@lru_cache(maxsize=1)
def load_model(definition: str) -> BytePairModel:
    """Load the model from a tokenizer's JSON definition, cached per process."""
    return BytePairModel(json.loads(definition))


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. of consecutive positions, which occur when a symbol repeats."""
    index = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(positions - index), index, 0)
    )
    return positions[(index - run_starts) % 2 == 0]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its own character if visible, otherwise to the next unused one from U+0100."""
    replacements = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [x if x.isprintable() and x != " " else next(replacements) for x in chars]


def _validate_byte_level_config(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or "merges" not in model
        or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers without a normalizer are supported"
        )
