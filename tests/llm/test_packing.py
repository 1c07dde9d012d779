"""Tests for document splitting and best-two-fit sequence packing."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from alsoliked.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_documents,
    pack_sequences,
)
from alsoliked.llm.queries import BYTE_TOKENIZER
from alsoliked.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    random_text,
)
from tests.support import make_df, collect_sorted

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def pack_by_histogram(lengths, capacity):
    patterns = best_two_fit(
        np.bincount(np.array(lengths, dtype=int), minlength=capacity + 1)
    )
    return [
        sorted(p.lengths.elements()) for p in patterns for _ in range(p.n_sequences)
    ]


def pack_sequentially(lengths, capacity):
    unpacked, sequences = sorted(lengths), []
    while unpacked:
        sequence = []
        for length in sorted(unpacked, reverse=True):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                unpacked.remove(length)
        while len(sequence) > 1:
            shortest = min(sequence)
            free_capacity = capacity - sum(sequence) + shortest
            candidates = [length for length in unpacked if length > capacity / 6]
            pairs = [
                p
                for p in combinations(candidates, 2)
                if shortest < sum(p) <= free_capacity
            ]
            if not pairs:
                break
            for length in max(pairs, key=lambda pair: (sum(pair), max(pair))):
                unpacked.remove(length)
                sequence.append(length)
            sequence.remove(shortest)
            unpacked.append(shortest)
        sequences.append(sorted(sequence))
    return sequences


def test_two_for_one_swap_uses_fewer_sequences_than_greedy_packing():
    assert pack_by_histogram([5, 4, 3, 3, 3, 2], 10) == [[2, 3, 5], [3, 3, 4]]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 24), max_size=40))
def test_histogram_packing_matches_sequential_packing(lengths):
    assert pack_by_histogram(lengths, 24) == pack_sequentially(lengths, 24)


def test_packs_trillions_of_pieces_with_few_patterns_and_little_padding():
    histogram = np.append(0, np.random.default_rng(0).integers(1, 4, 1024) * 10**12)
    histogram //= np.arange(200, 1225)
    patterns = list(best_two_fit(histogram))
    assert len(patterns) < 3 * 1024
    assert (
        sum(p.n_sequences for p in patterns)
        < 1.001 * (histogram @ np.arange(1025)) / 1024
    )


def test_sequences_contain_every_token_exactly_once(spark):
    texts = [*EDGE_CASE_TEXTS, " a" * 31, " a" * 32, " a" * 63, random_text(0, 5000)]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    pieces_df = split_documents(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        32,
        end_id=2,
    )
    packed_df = pack_sequences(pieces_df, 32)

    expected = Counter()
    for doc_id, text in rows:
        ids = (*reference_token_ids(BYTE_TOKENIZER, text), 2)
        for piece, end in enumerate(range((len(ids) - 1) % 32 + 1, len(ids) + 1, 32)):
            expected[doc_id, piece, max(end - 32, 0), ids[max(end - 32, 0) : end]] += 1
    actual = packed_df.collect()
    assert (
        Counter((p.doc_id, p.piece, p.start, tuple(p.token_ids)) for p in actual)
        == expected
    )

    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(
        range(len(pack_sequentially([p.length for p in actual], 32)))
    )
    assert max(map(len, sequences.values())) == 32
    assert all(
        sequences[p.sequence_id][p.offset :][: p.length] == p.token_ids for p in actual
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, configured):
    rows = [(n, 0, 3 if n % 3 else 1 + n % 10, "old") for n in range(600)]
    pieces_df = make_df(spark, rows, f"{PIECE_SCHEMA}, offset string")
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        repartitioned_rows = collect_sorted(
            pack_sequences(pieces_df.repartition(5), 10)
        )
    assert repartitioned_rows == collect_sorted(pack_sequences(pieces_df, 10))
    assert len({row[3:] for row in repartitioned_rows}) == len(rows)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="does not fit"):
        pack_sequences(make_df(spark, [(1, 0, length)], PIECE_SCHEMA), 10)
