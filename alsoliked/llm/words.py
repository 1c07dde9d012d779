"""Dictionary-encoded tokenization of text batches, and hashing of word sequences."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from alsoliked.llm.ragged import Ragged, lengths_to_offsets

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_INVERSE_GAMMA = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


@dataclass(frozen=True)
class TokenizedTexts:
    """A vocabulary of distinct words, and each text encoded as indices into it."""

    vocabulary: pa.Array
    codes: Ragged

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per vocabulary word, with shape ``(2, n)``."""
        return compute_fingerprints(self.vocabulary)


def compute_fingerprints(strings: pa.Array) -> np.ndarray:
    """Return each string's 128-bit hash as two 64-bit halves, with shape ``(2, n)``."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, byte_strings)), "<u8")
        .reshape(-1, 2)
        .T
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The texts must not be null."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return TokenizedTexts(words.dictionary, Ragged(words.indices.to_numpy(), offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each non-empty ``hashes[start:end]`` using prefix sums."""
    prefix_sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(hashes), _INVERSE_GAMMA))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
