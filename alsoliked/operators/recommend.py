"""Top-N recommendations from user histories and neighbor lists."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alsoliked.functions.numeric import desc_rounded
from alsoliked.functions.scores import ARRAY_RULES, ScoreRule, weighted_mean
from alsoliked.operators.blocks import BlockReducer, Cells
from alsoliked.operators.groups import semi_join, top_per_group, union_all
from alsoliked.operators.prepare import PAIR
from alsoliked.operators.products import (
    Stripes,
    reduce_rows,
    estimate_stripe_load,
    build_stripes,
)
from alsoliked.operators.sampling import strongest_preferences
from alsoliked.operators.similarity import EDGE
from alsoliked.rules import NO_RULES, Rules
from alsoliked.sources.scratch import materialize
from alsoliked.validation import require_positive

# Candidate status markers. The highest takes precedence; unmarked terms count as _NOMINATED.
_NOMINATED, _ALLOWED, _BLOCKED = range(3)

_NAN = "double('NaN')"


def generate_candidates(
    history: DataFrame,
    neighbors: DataFrame,
    rules: Rules = NO_RULES,
    max_preferences: int | None = None,
) -> Stripes:
    """Join each rated item to its neighbors, as stripes of ``neighbor_id`` and ``similarity``.

    If ``max_preferences`` is set, only that many of each user's strongest ratings are used.
    """
    seed_ratings = _filter_target_users(history, rules)
    if max_preferences is not None:
        seed_ratings = strongest_preferences(seed_ratings, max_preferences)
    if seed_ratings is not history:
        seed_ratings = materialize(seed_ratings)
    ratings = seed_ratings.select(*PAIR, "rating")
    edges = _filter_edges_to_items(rules.items, neighbors)
    return build_stripes(ratings, edges, "item_id", "user_id", "neighbor_id").drop(
        "item_id"
    )


def score_candidates(
    candidates: Stripes,
    history: DataFrame,
    *,
    score: ScoreRule = weighted_mean,
    rules: Rules = NO_RULES,
    exclude_seen: bool = True,
    min_evidence: int = 1,
    n_best: int | None = None,
) -> DataFrame:
    """Aggregate candidate terms into scores, keeping each user's top ``n_best`` items if set.

    Seen, denied and allowed pairs are unioned with the terms as marker rows, because joining them
    to the scores afterwards would shuffle every candidate again.
    """
    require_positive(min_evidence=min_evidence)
    target_history = _filter_target_users(history, rules)
    seen = _build_marker_rows(
        (
            history
            if target_history is history
            else materialize(target_history.select(*PAIR))
        ),
        _BLOCKED,
    )
    pair_rules = ((rules.denied, _BLOCKED), (rules.allowed, _ALLOWED))
    rule_markers = [
        _build_marker_rows(pairs, marker)
        for pairs, marker in pair_rules
        if pairs is not None
    ]
    for markers in [seen, *rule_markers] if exclude_seen else rule_markers:
        candidates = candidates.union(Stripes(markers, markers.count()))
    required_marker = _NOMINATED if rules.allowed is None else _ALLOWED

    def score_terms(terms: DataFrame) -> DataFrame:
        scores = _aggregate_scores(terms, score, required_marker, min_evidence)
        return scores if n_best is None else top_items(scores, n_best)

    load_estimate = union_all([seen, *rule_markers])
    if n_best is None:
        return reduce_rows(candidates, "user_id", load_estimate, score_terms)
    block_reducer = _build_top_n_reducer(
        "user_id", score, n_best, required_marker, min_evidence
    )
    return reduce_rows(
        candidates, "user_id", load_estimate, score_terms, True, block_reducer
    )


def recommend(
    history: DataFrame,
    neighbors: DataFrame,
    n: int = 10,
    *,
    score: ScoreRule = weighted_mean,
    rules: Rules = NO_RULES,
    max_preferences: int | None = None,
    exclude_seen: bool = True,
    min_evidence: int = 1,
) -> DataFrame:
    """Return each user's top ``n`` items as ``user_id, item_id, rank, score, evidence``.

    ``evidence`` is the number of the user's items that contributed to a score. With only one, the
    weighted mean equals that item's rating regardless of how weak the similarity is. Set
    ``min_evidence`` to 2 to exclude these low-confidence recommendations.
    """
    return score_candidates(
        generate_candidates(history, neighbors, rules, max_preferences),
        history,
        score=score,
        rules=rules,
        exclude_seen=exclude_seen,
        min_evidence=min_evidence,
        n_best=n,
    )


def top_items(scores: DataFrame, n: int) -> DataFrame:
    """Return each user's ``n`` highest-scoring items, breaking ties by lowest item id."""
    top_n = top_per_group(scores, "user_id", [desc_rounded("score"), "item_id"], n)
    return top_n.select(*PAIR, "rank", *scores.drop(*PAIR).columns)


def top_users_per_item(
    history: DataFrame, neighbors: DataFrame, items: DataFrame, n: int, score: ScoreRule
) -> DataFrame:
    """For each of ``items``, return the ``n`` highest-scoring users who have not seen it.

    Terms are partitioned by candidate item, so aggregation and top-N selection run in one task.
    """
    edges = materialize(_filter_edges_to_items(items, neighbors))
    ratings = history.select(*PAIR, "rating")
    # Stripes cannot contain nulls, so use NaN as a sentinel for missing ratings.
    filled_ratings = ratings.dropna(subset=PAIR).withColumn(
        "rating", F.expr(f"nvl(rating, {_NAN})")
    )
    candidates = build_stripes(
        edges, filled_ratings, "item_id", "neighbor_id", "user_id"
    ).drop("item_id")
    seen_pairs = materialize(semi_join(filled_ratings.select(*PAIR), items, "item_id"))
    seen = seen_pairs.selectExpr(
        "item_id AS neighbor_id", "array(user_id) AS user_id", f"{_BLOCKED} AS _mark"
    )

    def select_top_users(terms: DataFrame) -> DataFrame:
        scores = _aggregate_scores(
            terms.withColumn("rating", F.expr(f"nullif(rating, {_NAN})")), score
        )
        top_n = top_per_group(scores, "item_id", [desc_rounded("score"), "user_id"], n)
        return top_n.select("item_id", "user_id", "rank", "score", "evidence")

    load_estimate = estimate_stripe_load(
        edges, filled_ratings, "item_id", "neighbor_id"
    ).union(seen_pairs.select("item_id"))
    terms = candidates.union(Stripes(seen, seen_pairs.count()))
    block_reducer = _build_top_n_reducer("item_id", score, n)
    return reduce_rows(
        terms, "neighbor_id", load_estimate, select_top_users, True, block_reducer
    )


def recommendation_lists(recommendations: DataFrame) -> DataFrame:
    """Collect each user's ``(rank, item_id, score)`` entries into ``items``, sorted by rank."""
    entries = F.sort_array(F.collect_list(F.struct("rank", "item_id", "score")))
    return recommendations.groupBy("user_id").agg(entries.alias("items"))


def _filter_edges_to_items(items: DataFrame | None, neighbors: DataFrame) -> DataFrame:
    edges = neighbors.select(*EDGE, "similarity").where("similarity IS NOT NULL")
    if items is None:
        return edges
    return semi_join(edges, items.selectExpr("item_id AS neighbor_id"), "neighbor_id")


def _aggregate_scores(
    terms: DataFrame,
    score: ScoreRule,
    required_marker: int = _NOMINATED,
    min_evidence: int = 1,
) -> DataFrame:
    max_marker = "max(_mark)" if "_mark" in terms.columns else "NULL"
    scores = terms.groupBy("user_id", F.expr("neighbor_id AS item_id")).agg(
        score().alias("score"),
        F.expr("count(similarity) AS evidence"),
        F.expr(f"coalesce({max_marker}, {_NOMINATED}) AS _mark"),
    )
    return scores.where(
        f"_mark = {required_marker} AND evidence >= {min_evidence}"
    ).drop("_mark")


def _build_top_n_reducer(
    group_key: str,
    score: ScoreRule,
    n: int,
    required_marker: int = _NOMINATED,
    min_evidence: int = 1,
) -> BlockReducer | None:
    """Build a block reducer for the top ``n`` results of ``_aggregate_scores`` per user or item.

    Returns ``None`` if the scoring rule has no array implementation.
    """
    array_rule = ARRAY_RULES.get(score)
    if array_rule is None:
        return None

    def select_top_n(cells: Cells) -> Iterator[tuple]:
        markers = cells.terms("_mark")
        ratings = cells.terms("rating")
        if group_key == "item_id":
            ratings[np.isnan(ratings)] = 0.0
        scores = array_rule(cells.sum, cells.terms("similarity"), ratings)
        evidence = cells.sum(markers == _NOMINATED)
        is_eligible = evidence == cells.n_terms
        if required_marker == _ALLOWED:
            is_eligible = ~is_eligible & (cells.sum(markers == _BLOCKED) == 0)
        indices, ranks = cells.best(scores, is_eligible & (evidence >= min_evidence), n)
        yield indices, {
            "rank": ranks,
            "score": scores[indices],
            "evidence": evidence[indices],
        }

    if group_key == "item_id":
        return BlockReducer(
            "user_id", ["similarity", "_mark"], ["rating"], PAIR[::-1], select_top_n
        )
    return BlockReducer(
        "neighbor_id", ["rating", "_mark"], ["similarity"], PAIR, select_top_n
    )


def _filter_target_users(df: DataFrame, rules: Rules) -> DataFrame:
    users = rules.users if rules.allowed is None else rules.allowed
    return df if users is None else semi_join(df, users, "user_id")


def _build_marker_rows(pairs: DataFrame, marker: int) -> DataFrame:
    valid_pairs = pairs.dropna(subset=PAIR)
    return valid_pairs.selectExpr(
        "user_id", "array(item_id) AS neighbor_id", f"{marker} AS _mark"
    )
