"""Tests for SetSketch and near-duplicate grouping, against an all-pairs Jaccard reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from alsoliked.llm import components, near_links
from alsoliked.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from alsoliked.llm.ragged import Ragged
from alsoliked.llm.set_sketch import JointEstimate, choose_band_width, sketch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    make_documents_df,
    replace_random_words,
    random_text,
    split_words,
)
from tests.support import make_df, collect_as_dict, collect_sorted


def shingles(text, size):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    }


def brute_force_groups(texts, shingle_size):
    sets = [shingles(text, shingle_size) for text in texts]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(sets[n]), label, n == label) for n, label in enumerate(labels)]


def build_sketches(sets):
    return sketch(Ragged.from_lists(sets, np.uint64))


def test_sketches_merge_by_elementwise_max():
    elements = np.random.default_rng(0).integers(1 << 63, size=3000)
    partial_sketches = build_sketches([elements[:1], elements[1:40], elements[20:], []])
    assert (partial_sketches.max(axis=0) == build_sketches([elements])[0]).all()


@pytest.mark.parametrize(
    ("shared", "only_ours", "only_theirs"), [(80, 10, 10), (4, 0, 1), (30, 50, 20)]
)
def test_joint_estimate_maximizes_likelihood_and_approximates_jaccard(
    shared, only_ours, only_theirs
):
    union_size = shared + only_ours + only_theirs
    elements = np.random.default_rng(1).integers(1 << 63, size=(400, union_size))
    left = elements[:, : shared + only_ours]
    right = elements[:, only_ours:]
    estimate = JointEstimate(
        build_sketches(left), left.shape[1], build_sketches(right), right.shape[1]
    )
    similarity = estimate.similarity()

    assert (
        similarity.mean() == pytest.approx(shared / union_size, abs=0.01)
        and similarity.std() < 0.035
    )
    for candidate in np.linspace(0, 0.6, 7):
        assert (
            estimate.log_likelihood(similarity)
            >= estimate.log_likelihood(candidate) - 1e-3
        ).all()
    assert (estimate.may_reach(0.8) == (shared / union_size >= 0.8)).all()


def test_bands_are_narrower_for_lower_thresholds():
    assert [choose_band_width(threshold) for threshold in (0.5, 0.8, 1.0)] == [
        2,
        5,
        200,
    ]


@pytest.mark.parametrize("size", [4, 5])
def test_groups_match_brute_force_for_duplicates_chains_and_threshold_pairs(
    spark, size
):
    words = [f"u{n}" for n in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        *(" ".join(words[:n]) for n in (99 + size, 79 + size, 62 + size)),
        *(" ".join(words[n : n + 100]) for n in range(290, 120, -10)),
        *(replace_random_words(random_text("long", 20_000), n, 100) for n in range(2)),
    ]
    report_df = find_near_duplicates(make_documents_df(spark, enumerate(texts)), size)
    assert collect_sorted(report_df) == brute_force_groups(texts, size)


def test_groups_match_brute_force_with_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_links, "TILE_BYTES", 60_000)
    page = random_text("page", 120)
    boilerplate = random_text("boilerplate", 70)
    texts = [
        *(replace_random_words(page, n, 2 + n % 6) for n in range(150)),
        *(f"{boilerplate} {random_text(n, 6 + n % 30)}" for n in range(120)),
        *(
            f"{boilerplate} {replace_random_words(random_text(n, 6 + n % 30), n, 1)}"
            for n in range(0, 120, 7)
        ),
    ]
    random.Random(0).shuffle(texts)
    assert collect_sorted(
        find_near_duplicates(make_documents_df(spark, enumerate(texts)), 4)
    ) == brute_force_groups(texts, 4)


def test_keeps_one_row_per_group_with_all_columns(spark):
    page = random_text(1, 200)
    other_page = random_text(2, 200)
    expected_rows = [(3, page), (None, other_page), (8, None), (9, "")]
    duplicate_rows = [
        (3, page),
        (7, replace_random_words(page, 0, 1)),
        (None, page),
        (None, other_page),
        (8, None),
    ]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, duplicate_rows + expected_rows)
    )
    assert Counter(collect_sorted(deduped_df)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    )


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_finds_connected_components_of_chain_and_star_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    chain = random.Random(0).sample(range(20), 20)
    edges = [*zip(chain, chain[1:], strict=False), *((n, 140) for n in range(100, 140))]
    components_df = components.find_components(
        make_df(spark, edges, "a bigint, b bigint")
    )
    assert collect_as_dict(components_df) == dict.fromkeys(
        range(1, 20), 0
    ) | dict.fromkeys(range(101, 141), 100)
