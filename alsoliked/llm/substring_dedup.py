"""Substring deduplication across a corpus, with a count-min sketch prefilter.

Documents are shuffled once into blocks of a few megabytes, and each pass reuses that shuffle.

1. Each block sketches its sliding windows. The corpus-wide sketch is too large for one machine, so
   it is sharded by hash: each shard merges its part of every block's sketch, at four bytes per
   window, and returns to each block a bitmap of the windows estimated to occur more than once.
2. Only those candidates are grouped exactly, by a 128-bit fingerprint of their words, to find the
   first occurrence of each. The sketch never underestimates, so no duplicate is missed.
3. Each block removes the words covered by later occurrences.

A block emits at most two entries per window, so a passage shared by most documents does not become
a hot key. As the corpus grows, blocks and shards increase in number rather than in size.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alsoliked.llm.batches import (
    Columns,
    column,
    map_cogroups,
    map_groups,
    decode_binary_column,
)
from alsoliked.llm.count_min import CountMinSketch
from alsoliked.llm.documents import document_id, document_text, select_id_and_text
from alsoliked.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from alsoliked.llm.words import hash_spans, split_words
from alsoliked.operators.groups import shuffle_partitions
from alsoliked.validation import require_positive

BLOCK_BYTES = 4 << 20
BLOCKS_PER_SHARD = 3

_ROW_OVERHEAD = 100
_MAX_ID = np.iinfo(np.int64).max
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_CANDIDATES_SCHEMA = (
    "shard int, block int, high binary, low binary, doc_ids binary, starts binary"
)
_RESULT_SCHEMA = (
    "text string, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, length: bigint>>"
)


def find_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed``, ``removed`` per row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    falls in a window of ``window`` words that also occurs earlier in the input: in a document with
    a smaller id, or earlier in the same one. ``removed`` lists those spans, measured in words.
    Whitespace between the remaining words is preserved, and texts shorter than a window are
    unchanged.

    Rows with the same id are ordered by text hash, so one of several duplicate rows keeps its
    text.

    ``block_bytes`` does not affect the result. A worker needs about fifty times that much memory,
    and the number of shuffled rows is inversely proportional to its square, so use about 64 MB for
    tens of terabytes.
    """
    deduplicated = _remove_repeats(select_id_and_text(docs), window, block_bytes)
    return deduplicated.select("others.doc_id", *_parse_result_schema().names)


def drop_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Deduplicate ``text`` as in ``find_repeated_passages``; keep all rows, columns and nulls."""
    text = F.when(~F.col("no_text"), F.col("text"))
    columns = (
        text if name.lower() == "text" else F.col("others")[name]
        for name in docs.columns
    )
    return (
        _remove_repeats(docs, window, block_bytes).select(*columns).toDF(*docs.columns)
    )


def _parse_result_schema() -> StructType:
    return StructType.fromDDL(_RESULT_SCHEMA)


def _remove_repeats(docs: DataFrame, window: int, block_bytes: int) -> DataFrame:
    require_positive(window=window, block_bytes=block_bytes)
    blocks, n_blocks = _assign_blocks(docs, block_bytes)
    n_shards = math.ceil(n_blocks / BLOCKS_PER_SHARD)
    n_partitions = min(n_blocks, shuffle_partitions(docs.sparkSession))
    blocks = blocks.repartition(n_partitions, "block")
    load_block = partial(_Block, window=window, n_shards=n_shards)

    def cogroup_with_blocks(
        results: DataFrame, func, schema: str | StructType
    ) -> DataFrame:
        results = results.repartition(n_partitions, "block")
        return map_cogroups(
            blocks, results, ["block"], lambda b, r: func(load_block(b), r), schema
        )

    sketches = map_groups(
        blocks,
        ["block"],
        lambda rows: load_block(rows).sketch(),
        "shard int, block int, keys binary",
    )
    estimates = map_groups(
        sketches,
        ["shard"],
        _flag_repeated_keys,
        "block int, shard int, repeated binary",
    )
    candidates = cogroup_with_blocks(estimates, _Block.candidates, _CANDIDATES_SCHEMA)
    duplicates = map_groups(
        candidates, ["shard"], _find_duplicate_occurrences, "block int, starts binary"
    )
    schema = StructType(
        [*blocks.select("others", "no_text").schema, *_parse_result_schema()]
    ).toNullable()
    return cogroup_with_blocks(duplicates, _Block.without, schema)


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the documents with their assigned block id, and the total number of blocks."""
    rows = docs.select(
        document_id(),
        document_text(),
        F.col("text").isNull().alias("no_text"),
        F.struct("*").dropFields("text").alias("others"),
    ).withColumn("key", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2))
    key_stats = rows.groupBy("key").agg(
        F.count("*").alias("n"),
        F.max(F.octet_length("text") + _ROW_OVERHEAD).alias("size"),
    )
    total_bytes, skew_bytes = key_stats.selectExpr(
        "sum(n * size)", "max((n - 1) * size)"
    ).first()
    # A block is a key range. If the duplicates of a single row would fill whole blocks, salt every
    # range to spread it across that many blocks.
    n_salts = 1 + (skew_bytes or 0) // block_bytes
    n_ranges = 1 + (total_bytes or 0) // (block_bytes * n_salts)
    key_range = F.expr(f"key DIV {(1 << 62) // n_ranges + 1}")
    salt = F.monotonically_increasing_id() % n_salts if n_salts > 1 else 0
    return (
        rows.withColumn("block", (key_range * n_salts + salt).cast("int")),
        n_ranges * n_salts,
    )


class _Block:
    """One block's documents in corpus order. Windows are identified by their first word's index."""

    def __init__(self, rows: pa.Table, window: int, n_shards: int) -> None:
        self._rows = rows.sort_by([("doc_id", "ascending"), ("key", "ascending")])
        self._number = rows["block"][0].as_py()
        self._window = window
        self._n_shards = np.uint64(n_shards)
        self._words = split_words(column(self._rows, "text"))

    def sketch(self) -> Columns:
        """Return a sparse sketch per shard: each key once, or twice if repeated in this block."""
        _, hashes = self._windows(self._words.hashes()[0])
        addresses = np.sort(self._addresses(hashes))
        addresses = addresses[_first_two_mask(addresses)]
        return self._by_shard(addresses, addresses.astype(np.uint32))

    def candidates(self, estimates: pa.Table) -> Columns:
        """Return, per shard, this block's first occurrence of each window flagged as repeated."""
        high_hashes, low_hashes = self._words.hashes()
        starts, high = self._windows(high_hashes)
        addresses = self._addresses(high)
        order = np.argsort(addresses)
        is_repeated = np.ones(len(order), dtype=bool)
        emitted = order[_first_two_mask(addresses[order])]
        n_emitted = np.unique(addresses[emitted] >> np.uint64(32), return_counts=True)[
            1
        ]
        bits = np.unpackbits(
            decode_binary_column(estimates.sort_by("shard")["repeated"], np.uint8)
        )
        is_repeated[emitted] = bits[_bit_layout(n_emitted)[1]]

        starts, high, addresses = (
            starts[is_repeated],
            high[is_repeated],
            addresses[is_repeated],
        )
        low = hash_spans(
            low_hashes[self._words.codes.values], starts, starts + self._window
        )
        order = np.lexsort((low, high))
        is_first = np.zeros(len(order), dtype=bool)
        is_first[order] = run_start_mask(high[order], low[order])

        # Duplicates within the block need no grouping, so emit only their starts, after those of
        # the first occurrences.
        order = np.lexsort((~is_first, addresses >> np.uint64(32)))
        row_indices = (
            np.searchsorted(self._words.codes.offsets, starts, side="right") - 1
        )
        doc_ids = self._rows["doc_id"].fill_null(_MAX_ID).to_numpy()[row_indices]
        shard, block, all_starts = self._by_shard(
            addresses[order], starts[order].astype(np.uint32)
        )
        first_indices = order[is_first[order]]
        _, _, *entries = self._by_shard(
            *(x[first_indices] for x in (addresses, high, low, doc_ids))
        )
        return shard, block, *entries, all_starts

    def without(self, duplicates: pa.Table) -> Columns:
        """Return the documents with the words covered by duplicate windows removed."""
        offsets = self._words.codes.offsets
        starts = np.sort(decode_binary_column(duplicates["starts"], np.uint32)).astype(
            np.int64
        )
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        is_span_start = run_start_mask(row_indices) | (
            np.diff(starts, prepend=0) > self._window
        )
        lengths = (
            starts[np.roll(is_span_start, -1)] + self._window - starts[is_span_start]
        )
        span_starts = (starts - offsets[row_indices])[is_span_start]
        doc_span_offsets = np.searchsorted(
            row_indices[is_span_start], np.arange(len(offsets))
        )

        texts = self._rows["text"].cast(pa.large_binary()).to_pylist()
        for row in np.unique(row_indices[is_span_start]):
            spans = slice(doc_span_offsets[row], doc_span_offsets[row + 1])
            texts[row] = _remove_word_spans(
                texts[row], span_starts[spans], lengths[spans]
            )
        removed = pa.StructArray.from_arrays(
            [span_starts, lengths], ["start", "length"]
        )
        return (
            self._rows["others"],
            self._rows["no_text"],
            pa.array(texts, pa.string()),
            self._words.codes.lengths,
            np.diff(lengths_to_offsets(lengths)[doc_span_offsets]),
            pa.ListArray.from_arrays(pa.array(doc_span_offsets, pa.int32()), removed),
        )

    def _windows(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = self._words.codes
        text_ends = np.repeat(codes.offsets[1:], codes.lengths)
        starts = np.flatnonzero(
            np.arange(len(codes.values)) + self._window <= text_ends
        )
        return starts, hash_spans(
            word_hashes[codes.values], starts, starts + self._window
        )

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Pack the shard id into the upper 32 bits and the shard-local key into the lower 32."""
        shift = np.uint64(32)
        shards = (hashes >> shift) * self._n_shards >> shift
        return shards << shift | hashes.astype(np.uint32)

    def _by_shard(self, addresses: np.ndarray, *values: np.ndarray) -> Columns:
        shards = addresses >> np.uint64(32)
        shard_starts = np.flatnonzero(run_start_mask(shards))
        packed = (
            Ragged(x, np.append(shard_starts, len(shards))).to_binary() for x in values
        )
        return shards[shard_starts], np.full(len(shard_starts), self._number), *packed


def _flag_repeated_keys(sketches: pa.Table) -> Columns:
    """Merge a shard's sketches and return a bitmap per block of the keys estimated to repeat."""
    keys = decode_binary_column(sketches["keys"], np.uint32)
    merged = CountMinSketch(len(keys))
    merged.add(keys)
    byte_offsets, bit_positions = _bit_layout(
        np.diff(_fragment_offsets(sketches["keys"], keys))
    )
    bits = np.zeros(8 * byte_offsets[-1], dtype=bool)
    bits[bit_positions] = merged.estimate(keys) > 1
    return (
        sketches["block"],
        sketches["shard"],
        Ragged(np.packbits(bits), byte_offsets).to_binary(),
    )


def _bit_layout(n_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets and bit positions of concatenated, byte-aligned bitmaps."""
    byte_offsets = lengths_to_offsets(-(-n_bits // 8))
    return byte_offsets, concat_ranges(8 * byte_offsets[:-1], n_bits)


def _find_duplicate_occurrences(candidates: pa.Table) -> Columns:
    """Group a shard's candidates by fingerprint; return later occurrences' starts per block."""
    candidates = candidates.sort_by("block")
    high, low = (
        decode_binary_column(candidates[name], np.uint64) for name in ("high", "low")
    )
    order = np.lexsort(
        (decode_binary_column(candidates["doc_ids"], np.int64), low, high)
    )
    first_indices = order[run_start_mask(high[order], low[order])]

    values = decode_binary_column(candidates["starts"], np.uint32)
    starts = Ragged(values, _fragment_offsets(candidates["starts"], values))
    entry_offsets = _fragment_offsets(candidates["high"], high)
    source_rows = np.searchsorted(entry_offsets, first_indices, side="right") - 1
    is_duplicate = np.ones(len(values), dtype=bool)
    is_duplicate[
        first_indices - entry_offsets[source_rows] + starts.offsets[source_rows]
    ] = False
    return candidates["block"], starts.where(is_duplicate).to_binary()


def _fragment_offsets(fragments: pa.ChunkedArray, values: np.ndarray) -> np.ndarray:
    return lengths_to_offsets(pc.binary_length(fragments).to_numpy() // values.itemsize)


def _first_two_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the first two occurrences of each value in a sorted array."""
    mask = np.ones(len(sorted_values), dtype=bool)
    mask[2:] = sorted_values[2:] != sorted_values[:-2]
    return mask


def _remove_word_spans(
    text: bytes, span_starts: np.ndarray, lengths: np.ndarray
) -> bytes:
    """Remove the given word spans along with their trailing whitespace."""
    is_word = _IS_WORD_BYTE[np.frombuffer(text, np.uint8)]
    word_starts = np.append(
        np.flatnonzero(is_word & run_start_mask(is_word)), len(text)
    )
    keep_starts = [0, *word_starts[span_starts + lengths]]
    keep_ends = [*word_starts[span_starts], len(text)]
    result = b"".join(
        text[start:end] for start, end in zip(keep_starts, keep_ends, strict=True)
    )
    return result.rstrip() if keep_starts[-1] == len(text) else result
