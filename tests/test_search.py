"""Tests for similarity threshold searches and sketches against brute-force results."""

import numpy as np
import pytest

from alsoliked.operators.search import cosine_pairs, tanimoto_neighbors
from alsoliked.queries import common_sql as sql
from alsoliked.queries import reports
from tests.samples import edge_case_tables, write_tables
from tests.support import data_folder, make_df, members, run_sql, collect_sorted


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, spark, tmp_path_factory):
    if request.param == "sample":
        return data_folder("sf0.01")
    return write_tables(tmp_path_factory.mktemp("odd"), edge_case_tables())


def sql_rows(folder, statement):
    return [tuple(row.values()) for row in run_sql(folder, statement).to_pylist()]


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right)


def test_threshold_must_be_positive(skewed):
    with pytest.raises(ValueError, match="threshold"):
        cosine_pairs(skewed, 0)


def test_tanimoto_neighbors_scales_to_many_identical_items(spark):
    ratings = make_df(
        spark, [(user, item, 1.0) for user in (1, 2) for item in range(30_000)]
    )
    actual = members(collect_sorted(tanimoto_neighbors(ratings, 2, 0.2)))
    assert len(actual) == 30_000
    assert (actual[0], actual[1], actual[29_999]) == ({1, 2}, {0, 2}, {0, 1})


def test_reach_estimates(spark, folder):
    exact = sql_rows(
        folder,
        """SELECT item_id, period, count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest(['all', year(rated_at)::VARCHAR]) AS period FROM ratings)
           WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND period IS NOT NULL
           GROUP BY ALL ORDER BY ALL""",
    )
    actual = collect_sorted(reports.approx_item_reach(spark, folder))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=1
    )


def test_quantile_estimates(spark, folder):
    actual = collect_sorted(reports.approx_history_quantiles(spark, folder))
    assert len(actual) == 8
    for side, permille, n_values, size in actual:
        counts_sql = f"SELECT count(*) FROM ({sql.PREFERENCES}) GROUP BY {side}_id"
        sizes = np.array(sql_rows(folder, counts_sql))
        target_rank = len(sizes) * permille / 1000
        tolerance = 0.0005 * len(sizes) + 1
        assert n_values == len(sizes) and size in sizes
        assert (
            (sizes < size).sum() + 1 - tolerance
            <= target_rank
            <= (sizes <= size).sum() + tolerance
        )


def test_model_size_estimate(spark, folder):
    pairs_sql = sql.similarities(sql.PREFERENCES, sql.COOCCURRENCE)
    [(n_pairs, n_co_ratings)] = sql_rows(
        folder, f"SELECT count(*), sum(support) FROM ({pairs_sql})"
    )
    [(n_items,)] = sql_rows(
        folder, f"SELECT count(DISTINCT item_id) FROM ({sql.PREFERENCES})"
    )
    actual = reports.approx_model_size(spark, folder).first()
    assert tuple(actual) == (n_items, n_co_ratings, pytest.approx(n_pairs, rel=0.05))
