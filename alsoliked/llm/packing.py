"""Pack documents into fixed-size training sequences, splitting only those that exceed the capacity.

Pieces of equal length are interchangeable, so bin packing runs on the length histogram, whose size
depends on the capacity and not on the corpus. Each piece is then assigned a position by its rank
among pieces of the same length. This packs the corpus globally rather than per partition.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alsoliked.llm.batches import map_slices
from alsoliked.llm.digests import crc32_of_each
from alsoliked.llm.documents import select_id_and_text
from alsoliked.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from alsoliked.llm.tokenizing import make_text_encoder
from alsoliked.operators.groups import group_sizes, running_totals
from alsoliked.sources.scratch import materialize
from alsoliked.validation import require_positive

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, token_ids array<int>"
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "start",
)


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``n_sequences`` sequences: ``lengths[n]`` pieces of ``n`` tokens each."""

    lengths: Counter
    n_sequences: int


def split_documents(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents into pieces: ``doc_id, piece, start, length, ids_crc32, token_ids``.

    Every document ends in ``end_id``, so an empty one yields a one-token piece. A document longer
    than ``capacity`` is split into full-size pieces, except that the first holds the remainder.
    """
    require_positive(capacity=capacity)
    encode = make_text_encoder(docs.sparkSession, tokenizer, end_id)

    def split_batch(batch: pa.RecordBatch):
        ids = encode(batch["text"])
        n_pieces = -(-ids.lengths // capacity)
        doc_index = np.repeat(np.arange(len(ids)), n_pieces)
        piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        end = ids.lengths[doc_index] - (n_pieces[doc_index] - 1 - piece) * capacity
        start = np.maximum(end - capacity, 0)
        tokens = Ragged(ids.values, lengths_to_offsets(end - start)).to_arrow()
        return (
            batch["doc_id"].take(doc_index),
            piece,
            start,
            end - start,
            crc32_of_each(tokens),
            tokens,
        )

    return map_slices(select_id_and_text(docs), split_batch, _PIECES_SCHEMA)


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to every ``doc_id, piece, length`` row.

    Sequences are numbered from 0 and have no gaps. Pieces of equal length are assigned in order of
    ``doc_id`` and ``piece``; each duplicate row gets its own position. Other columns pass through,
    but existing ``sequence_id`` and ``offset`` columns are overwritten. Raises ``ValueError`` if a
    length is null or outside 1 to ``capacity``.
    """
    require_positive(capacity=capacity)
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    indexed_rows = materialize(
        rows.withColumn("row_id", F.monotonically_increasing_id())
    )
    sizes = indexed_rows.select("row_id", "row.length", "row.doc_id", "row.piece")

    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, n_pieces in group_sizes(sizes, "length", "n_pieces").take(capacity + 1):
        if length is None or not 1 <= length <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {capacity}"
            )
        histogram[length] = n_pieces
    slots = _slots(pieces.sparkSession, best_two_fit(histogram))

    ranked = running_totals(
        sizes, ["doc_id", "piece", "row_id"], "length", position=F.lit(1)
    )
    rank = F.col("position") - 1
    slot_condition = (F.col("length") == F.col("slot_length")) & (
        rank >= F.col("first_rank")
    )
    assignments = (
        ranked.join(F.broadcast(slots), slot_condition & (rank < F.col("end_rank")))
        .withColumn("place", rank - F.col("first_rank"))
        .selectExpr(
            "row_id",
            "first_sequence + place DIV per_sequence AS sequence_id",
            "start + place % per_sequence * length AS offset",
        )
    )
    return indexed_rows.join(assignments, "row_id").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``token_ids`` and per-piece ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "flatten(parts.token_ids) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[PackingPattern]:
    """Pack ``histogram[n]`` pieces of each length ``n``; the last index is the capacity.

    Greedily fill a sequence with the longest pieces that fit, then replace its shortest piece with
    the two unpacked pieces that best fill the free space, until utilization stops improving
    (Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm", 1991). The same pattern
    would repeat until one of its lengths runs out, so all repeats are emitted in one step, and the
    number of patterns depends on the capacity rather than the number of pieces.
    """
    remaining = histogram.copy()
    capacity = len(histogram) - 1
    while remaining.any():
        bin_items, free_space = [], capacity
        while (candidate_lengths := np.flatnonzero(remaining[: free_space + 1])).size:
            length = int(candidate_lengths[-1])
            n_packed = min(int(remaining[length]), free_space // length)
            bin_items += [length] * n_packed
            remaining[length] -= n_packed
            free_space -= length * n_packed

        while len(bin_items) > 1 and (
            pair := _find_better_fit_pair(remaining, min(bin_items), free_space)
        ):
            shortest = min(bin_items)
            bin_items.remove(shortest)
            bin_items += pair
            np.add.at(remaining, [shortest, *pair], [1, -1, -1])
            free_space = capacity - sum(bin_items)

        lengths = Counter(sorted(bin_items, reverse=True))
        n_repeats = min(int(remaining[length]) // n for length, n in lengths.items())
        for length, n in lengths.items():
            remaining[length] -= n * n_repeats
        yield PackingPattern(lengths, 1 + n_repeats)


def _find_better_fit_pair(
    remaining: np.ndarray, replaced_length: int, free_space: int
) -> list[int]:
    """Return the two remaining lengths that best replace a piece, or ``[]`` if none improve it."""
    available = replaced_length + free_space
    lengths = np.flatnonzero(remaining[:available])
    # As in the paper, pieces of up to a sixth of the capacity are reserved for filling gaps.
    lengths = lengths[6 * lengths > len(remaining) - 1]
    index = np.arange(len(lengths))
    pair_index = np.searchsorted(lengths, available - lengths, side="right") - 1
    is_valid_pair = (pair_index > index) | (
        (pair_index == index) & (remaining[lengths] > 1)
    )
    totals = np.where(is_valid_pair, lengths + lengths[pair_index], 0)
    if totals.max(initial=0) <= replaced_length:
        return []
    best = totals.argmax()
    return [int(lengths[pair_index[best]]), int(lengths[best])]


def _slots(spark: SparkSession, patterns: Iterator[PackingPattern]) -> DataFrame:
    """Build a lookup table of the piece rank range assigned to each length in each pattern."""
    slots = []
    n_assigned = Counter()
    first_sequence = 0
    for pattern in patterns:
        start = 0
        for length, n in pattern.lengths.items():
            end_rank = n_assigned[length] + n * pattern.n_sequences
            slots.append(
                (length, n_assigned[length], end_rank, n, first_sequence, start)
            )
            n_assigned[length] = end_rank
            start += n * length
        first_sequence += pattern.n_sequences
    columns = np.array(slots, dtype=np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_SLOT_COLUMNS))
