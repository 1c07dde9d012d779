"""Tests for fitted models, using dense linear algebra references or holdout metrics."""

import numpy as np
import pytest

from alsoliked.learning import factors
from alsoliked.learning.biases import fit_biases
from alsoliked.learning.blend import FEATURES, Blend, fit_blend
from alsoliked.learning.embeddings import segment_users
from alsoliked.learning.factors import Factors, FactorSettings, fit_factors
from alsoliked.learning.neighbor_weights import fit_neighbor_weights
from alsoliked.operators.prepare import binarize
from alsoliked.plans.factor_lists import recommend_by_factors
from alsoliked.queries import common_sql as sql
from alsoliked.queries import inputs, learned
from alsoliked.sources.tables import read_table
from tests.samples import edge_case_tables, skewed_ratings, write_tables
from tests.support import (
    data_folder,
    make_df,
    collect_as_dict,
    members,
    run_sql,
    collect_sorted,
)


def test_biases_match_reference_after_ten_iterations(skewed):
    user_ids, item_ids, ratings = map(np.array, zip(*skewed_ratings(), strict=True))
    users, user_idx = np.unique(user_ids, return_inverse=True)
    items, item_idx = np.unique(item_ids, return_inverse=True)
    residual, user_bias = ratings - ratings.mean(), np.zeros(len(users))
    for _ in range(10):
        item_bias = np.bincount(item_idx, residual - user_bias[user_idx]) / (
            np.bincount(item_idx) + 5
        )
        user_bias = np.bincount(user_idx, residual - item_bias[item_idx]) / (
            np.bincount(user_idx) + 5
        )
    expected = {("user", key): bias for key, bias in zip(users, user_bias, strict=True)}
    expected |= {
        ("item", key): bias for key, bias in zip(items, item_bias, strict=True)
    }
    actual = collect_as_dict(fit_biases(skewed).as_table(), "side", "entity_id", "bias")
    assert actual == pytest.approx(expected, abs=1e-13, rel=0)


def test_neighbor_weights_match_ridge_regression(skewed):
    users, items, _ = map(np.array, zip(*skewed_ratings(), strict=True))
    user_idx = np.unique(users, return_inverse=True)[1]
    interactions = np.zeros((user_idx.max() + 1, items.max() + 1))
    interactions[user_idx, items] = 1
    expected = {}
    for item, support in enumerate(interactions.T @ interactions):
        neighbors = sorted(
            set(np.flatnonzero(support)) - {item}, key=lambda j: (-support[j], j)
        )[:10]
        design = np.vstack(
            [interactions[:, neighbors], np.sqrt(10) * np.eye(len(neighbors))]
        )
        weights = np.linalg.lstsq(
            design, np.append(interactions[:, item], np.zeros(len(neighbors)))
        )[0]
        expected |= {
            (item, neighbor): weight
            for neighbor, weight in zip(neighbors, weights, strict=True)
        }
    assert collect_as_dict(fit_neighbor_weights(skewed)) == pytest.approx(
        expected, abs=1e-9
    )


def test_blend_matches_least_squares_fit(spark, tmp_path):
    folder = write_tables(tmp_path, edge_case_tables())
    neighbors_sql = sql.neighbors(sql.RATINGS, sql.TANIMOTO, 50)
    user_means_sql = (
        f"SELECT user_id, avg(rating) AS level FROM ({sql.RATINGS}) GROUP BY user_id"
    )
    holdout = run_sql(
        folder,
        f"""FROM ({sql.predictions(sql.HOLDOUT, sql.RATINGS, neighbors_sql)})
            LEFT JOIN ({user_means_sql}) USING (user_id) LEFT JOIN ({sql.ITEM_MEANS}) USING (item_id)
            ORDER BY user_id, item_id""",
    ).to_pandas()
    global_mean = np.mean(run_sql(folder, sql.RATINGS)["rating"])
    design = (
        holdout[["prediction", "level", "mean"]]
        .fillna(global_mean)
        .assign(one=1.0)
        .to_numpy()
    )
    expected = design @ np.linalg.lstsq(design, holdout["rating"])[0]
    actual = collect_sorted(learned.blended_predictions(spark, folder))
    assert [row[-1] for row in actual] == pytest.approx(expected, rel=1e-9)


def test_fits_and_saves_blend_with_constant_and_duplicate_features(spark, store):
    schema = ", ".join(f"{name} double" for name in (*FEATURES, "rating"))
    blend = fit_blend(
        make_df(spark, [(0.1, x, x, 1 + 2 * x) for x in (1.0, 2.0, 4.0)], schema)
    )
    assert (blend.intercept, *blend.weights.values()) == pytest.approx((1, 0, 1, 1))
    blend.save(store)
    assert Blend.load(store) == blend


@pytest.mark.parametrize("confidence", [None, 5.0], ids=["explicit", "implicit"])
def test_factors_are_exact_with_and_without_splitting_hot_item(
    spark, monkeypatch, configured, confidence
):
    rng = np.random.default_rng(3)
    matrix = rng.integers(1, 6, (100, 9)) * (rng.random((100, 9)) < 0.3).astype(float)
    matrix[:, 0] = rng.integers(1, 6, 100)
    ratings = make_df(
        spark, [(user, item, matrix[user, item]) for user, item in np.argwhere(matrix)]
    )

    def fit_factor_matrix(part_size, n_partitions):
        monkeypatch.setattr(factors, "PART_SIZE", part_size)
        with configured({"spark.sql.shuffle.partitions": n_partitions}):
            settings = FactorSettings(3, 2, 0.1, confidence)
            model = fit_factors(ratings.repartition(n_partitions), settings)
        return np.array(
            [
                row[1]
                for side in (model.users, model.items)
                for row in collect_sorted(side)
            ]
        )

    unsplit_factors = fit_factor_matrix(part_size=100, n_partitions=2)
    assert fit_factor_matrix(part_size=5, n_partitions=7) == pytest.approx(
        unsplit_factors, abs=1e-9
    )
    user_factors = unsplit_factors[:100]
    item_factors = unsplit_factors[100:]
    for vector, row in zip(user_factors, matrix, strict=True):
        weights, targets = (
            (row > 0, row) if confidence is None else (1 + confidence * row, row > 0)
        )
        gradient = (
            item_factors.T @ (weights * (item_factors @ vector - targets))
            + 0.1 * (row > 0).sum() * vector
        )
        assert gradient == pytest.approx(0, abs=1e-9)


def test_factor_predictions_outperform_global_mean_baseline(spark):
    folder = data_folder("sf0.01")
    actual = learned.factor_model_predictions(spark, folder).toPandas()
    global_mean = np.mean(run_sql(folder, sql.RATINGS)["rating"])
    assert len(actual) == run_sql(folder, sql.HOLDOUT).num_rows
    assert actual.prediction.between(0.5, 5).all() and not actual.known.all()
    error, baseline_error = (
        np.linalg.norm(actual.rating - pred)
        for pred in (actual.prediction, global_mean)
    )
    assert error <= 0.8 * baseline_error


def test_factor_recommendations_reach_popularity_baseline_with_higher_coverage(
    spark, store
):
    folder = data_folder("sf0.01")
    preferences = inputs.load_preferences(spark, folder)
    holdout = binarize(read_table(spark, folder, "holdout_ratings"))
    recommendations = members(
        collect_sorted(recommend_by_factors(preferences, store, holdout))
    )
    for user, seen in members(collect_sorted(preferences)).items():
        assert len(recommendations[user] - seen) == 10

    (_, hits, coverage), (_, baseline_hits, baseline_coverage) = collect_sorted(
        store.read("hit_report")
    )
    assert hits == sum(
        item in recommendations.get(user, ())
        for user, item, _ in collect_sorted(holdout)
    )
    assert hits >= baseline_hits and coverage >= 2 * baseline_coverage
    assert Factors.load(store.snapshot()).users.count() == len(recommendations)


def test_co_rated_items_have_similar_embeddings(spark):
    folder = data_folder("sf0.001")
    vectors = collect_as_dict(
        learned.item_embeddings(spark, folder), "item_id", "embedding"
    )
    matrix = np.array(list(vectors.values()))
    assert matrix.shape[1] == 16 and np.linalg.norm(matrix, axis=1) == pytest.approx(1)
    similar_pairs_sql = sql.edges(
        sql.PREFERENCES, sql.TANIMOTO, "support >= 3 AND similarity >= 0.2"
    )
    pairs = run_sql(folder, similar_pairs_sql).to_pylist()
    mean_cosine = np.mean(
        [np.dot(vectors[row["item_id"]], vectors[row["neighbor_id"]]) for row in pairs]
    )
    assert (
        mean_cosine - (matrix @ matrix.T)[np.triu_indices(len(matrix), 1)].mean()
        >= 0.25
    )


def test_segmentation_recovers_synthetic_clusters(spark):
    rng = np.random.default_rng(2)
    rows = [
        (user, int(item), 4.0)
        for user in range(90)
        for item in [999, *(user % 3 * 10 + rng.choice(10, 6, replace=False))]
    ]
    settings = FactorSettings(rank=3, iterations=8, regularization=0.1, confidence=3.0)
    actual = segment_users(make_df(spark, rows), 3, 5, settings).collect()
    assert len({(row.user_id % 3, row.segment) for row in actual}) == 3
    assert len(actual) == 90 and {row.segment_size for row in actual} == {30}
    assert all(
        [item // 10 for item in row.typical_items] == [row.user_id % 3] * 5
        for row in actual
    )
