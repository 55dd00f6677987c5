"""Validate factor models and recommendations against brute-force results and held-out ratings."""

import itertools
from dataclasses import replace
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tallymill import limits
from tallymill.operators.recommendation import als, lists, matching, tuning
from tallymill.operators.recommendation.approximate import (
    build_candidate_lists,
    recommend_from_candidates,
)
from tallymill.operators.recommendation.best_rated import recommend_top_rated_unseen
from tallymill.operators.recommendation.equations import solve_factors
from tallymill.operators.recommendation.model import (
    FACTORS_SCHEMA,
    NONNEGATIVE_ALS_SETTINGS,
    DEFAULT_ALS_SETTINGS,
    FactorModel,
)
from tallymill.operators.sampling import train_test_split
from tallymill.plans import recommenders
from tallymill.plans.inputs import PARSED_RATINGS_SQL, VALID_RATINGS_SQL, load_ratings
from tallymill.plans.ratings import TOP_RATED_UNSEEN_SQL
from tallymill.sources.tables import create_small_df
from tests import brute_force
from tests.support import assert_matches_sql, frame, rows, run_sql, settings

RUN_AHEAD = [
    recommenders.als_fit_factors,
    recommenders.als_fit_nonnegative,
    recommenders.als_predict_heldout,
    recommenders.als_predict,
    recommenders.als_compare_splits,
    recommenders.als_grid_search,
    recommenders.als_best_model,
    recommenders.movie_recommender_job,
    recommenders.recommend_all_users,
    recommenders.recommend_for_users,
    recommenders.recommend_unseen_movies,
    recommenders.approx_recommend_all_users,
    recommenders.similar_movies,
    recommenders.als_fold_in_new_users,
    recommenders.recommender_ranking_quality,
    recommenders.user_taste_segments,
]


def load_usable_ratings(folder):
    return run_sql(folder, VALID_RATINGS_SQL).df()


def load_saved_factors(result):
    """Load the user and movie factors of the saved model used to compute `result`."""
    (path,) = {
        file.rpartition("/")[0] for file in result.inputFiles() if "/factors-" in file
    }
    return split_factors(FactorModel.load(result.sparkSession, path).factors)


def split_factors(factors):
    pdf = frame(factors)
    return brute_force.get_factor_matrix(pdf, "user"), brute_force.get_factor_matrix(
        pdf, "movie"
    )


def make_random_model(spark, n_users, n_movies, dimensions=4):
    rng = np.random.default_rng(3)
    factor_rows = [
        (
            kind,
            2**33 + 7 * i,
            1,
            rng.normal(size=dimensions) * rng.exponential() * (i % 50 > 0),
        )
        for kind, size in (("user", n_users), ("movie", n_movies))
        for i in range(size)
    ]
    return FactorModel(create_small_df(spark, factor_rows, FACTORS_SCHEMA), dimensions)


def assert_top_k(recs, query_factors, item_factors, k=12, barred=None):
    """Assert that `recs` has the top k items for each query vector, excluding those in `barred`.

    The columns of `recs` must be in the order: query ID, rank, item, score.
    """
    recs = recs.set_axis(["seeker", "rank", "item", "score"], axis=1).sort_values(
        "rank"
    )
    recs_by_query = dict(list(recs.groupby("seeker")))
    assert set(recs_by_query) <= set(query_factors.index)
    for query_id, query_factor in query_factors.iterrows():
        scores = (item_factors @ query_factor).drop(
            list((barred or {}).get(query_id, ()))
        )
        query_recs = recs_by_query.get(query_id, recs[:0])
        assert query_recs["rank"].tolist() == list(range(1, min(k, len(scores)) + 1))
        assert query_recs.item.is_unique
        assert query_recs.score.is_monotonic_decreasing
        assert np.allclose(query_recs.score, scores[query_recs.item])
        assert np.allclose(query_recs.score, np.sort(scores)[::-1][:k])


def recall_at_k(recs, users, movies, k=12):
    kth_best_score = pd.Series(
        np.sort(users.values @ movies.values.T)[:, -k], index=users.index
    )
    return (recs.score.values >= kth_best_score[recs.user_id].values - 1e-9).mean()


def assert_converged(ratings, users, movies, nonnegative=False):
    """Assert that re-solving either the user or movie factors reduces the loss by less than 2%."""
    loss = brute_force.compute_objective(ratings, users, movies)
    refit_users = brute_force.best_factors(ratings, "user_id", movies, nonnegative)
    refit_movies = brute_force.best_factors(ratings, "movie_id", users, nonnegative)
    assert brute_force.compute_objective(ratings, refit_users, movies) > 0.98 * loss
    assert brute_force.compute_objective(ratings, users, refit_movies) > 0.98 * loss


@pytest.mark.parametrize("nonnegative", [False, True])
def test_factors_cover_all_ids_and_converge(run, folder, nonnegative):
    ratings = load_usable_ratings(folder)
    query = (
        recommenders.als_fit_nonnegative
        if nonnegative
        else recommenders.als_fit_factors
    )
    factors = run(query, folder)
    expected_counts = [
        (kind, *id_count)
        for kind in ("user", "movie")
        for id_count in ratings[f"{kind}_id"].value_counts().items()
    ]
    assert rows(factors, "kind", "id", "n_ratings") == sorted(expected_counts)

    users, movies = split_factors(factors)
    factor_matrix = np.vstack([users, movies])
    assert factor_matrix.shape[1] == 10
    assert np.isfinite(factor_matrix).all()
    assert (factor_matrix >= 0).all() == nonnegative
    assert_converged(ratings, users, movies, nonnegative)
    errors = ratings.rating - brute_force.predict_ratings(ratings, users, movies)
    assert errors.abs().mean() < (ratings.rating - ratings.rating.mean()).abs().mean()


@pytest.mark.parametrize("key", ["user_id", "movie_id"])
def test_fit_with_skewed_key_is_consistent_across_execution_strategies(
    spark, tables, key
):
    skewed_key = when(col("rating_id") % 3 == 0, 2**50).otherwise(col(key))
    train, test = tuning.split_ratings(
        load_ratings(spark, tables).withColumn(key, skewed_key), 90
    )
    grid = [
        replace(DEFAULT_ALS_SETTINGS, iterations=2),
        replace(NONNEGATIVE_ALS_SETTINGS, dimensions=4, iterations=1),
    ]

    def fit(conf):
        with settings(spark, conf):
            fits = als.fit_candidates(train, grid)
            factors = np.array([factor for *_, factor in rows(fits.joined.factors)])
            return factors, fits.errors(test)

    factors, errors = fit({})
    # Force many blocks, separate passes per candidate, and movie factors too large to broadcast.
    single_model_bytes = str(70 * 8 * train.select("movie_id").distinct().count())
    broadcast_confs = [
        {limits.BROADCAST_BYTES_KEY: size} for size in (single_model_bytes, "0")
    ]
    for conf in [{limits.GROUP_ROWS_KEY: "60"}, *broadcast_confs]:
        other_factors, other_errors = fit(conf)
        assert np.allclose(other_factors, factors, rtol=0, atol=1e-6)
        assert other_errors == pytest.approx(errors, abs=1e-6)
    with settings(spark, {limits.GROUP_ROWS_KEY: "300"}):
        assert_converged(frame(train), *split_factors(als.fit_factors(train).factors))


def test_grid_search_validation_error_matches_standalone_fit(spark, awkward_tables):
    ratings = load_ratings(spark, awkward_tables)
    grid = [replace(candidate, iterations=3) for candidate in tuning.GRID[::5]]
    train, validation = train_test_split(ratings, "rating_id", 0.75, seed=12)
    standalone_mae = tuning.holdout_mae(als.fit_factors(train, grid[1]), validation)
    assert tuning.grid_search(ratings, grid)[grid[1]] == pytest.approx(
        standalone_mae, abs=1e-9
    )


def test_nonnegative_factors_match_exhaustive_active_set_search():
    rng = np.random.default_rng(1)
    fixed_factors = rng.normal(size=(200, 3, 5))
    ratings = rng.normal(size=(200, 3, 1))
    equations = fixed_factors.mT @ np.concatenate([fixed_factors, ratings], axis=2)
    factors = solve_factors(
        equations, np.full(200, 3), replace(NONNEGATIVE_ALS_SETTINGS, penalty=0.001)
    )
    for factor, system in zip(factors, equations):
        lhs, rhs = system[:, :-1] + 0.003 * np.eye(5), system[:, -1]
        masks = map(np.array, itertools.product([0, 1], repeat=5))
        solutions = (
            np.linalg.solve(lhs * np.outer(m, m) + np.diag(1 - m), rhs * m)
            for m in masks
        )
        assert np.allclose(
            factor, max((x for x in solutions if x.min() >= 0), key=rhs.dot)
        )


def test_fit_is_independent_of_row_order(spark, awkward_tables):
    ratings = load_ratings(spark, awkward_tables)
    first, second = (
        split_factors(als.fit_factors(df).factors)[0]
        for df in (ratings, ratings.repartition(5))
    )
    assert np.allclose(first.sort_index(), second.sort_index(), atol=1e-9)


def test_saved_model_predicts_dot_products_and_null_for_unknown_ids(
    spark, tmp_path, either_layout
):
    factors = [("user", 2**40, 1, [1.0, 2.0]), ("movie", 5, 1, [3.0, 4.0])]
    FactorModel(create_small_df(spark, factors, FACTORS_SCHEMA), 2).save(
        str(tmp_path / "model")
    )
    pairs = create_small_df(
        spark, [(2**40, 5), (2**40, 6), (5, 5)], "user_id long, movie_id long"
    )
    predictions = FactorModel.load(spark, str(tmp_path / "model")).predict(pairs)
    assert rows(predictions) == [(5, 5, None), (2**40, 5, 11.0), (2**40, 6, None)]


def test_predicts_only_test_rows_with_ids_seen_in_training(run, folder):
    ratings = load_usable_ratings(folder)
    result = frame(run(recommenders.als_predict_heldout, folder))
    columns = ["rating_id", "user_id", "movie_id", "rating"]
    assert sorted(result[columns].values.tolist()) == sorted(
        ratings[columns].values.tolist()
    )

    train = result[result.split == "train"]
    has_known_ids = result.user_id.isin(train.user_id) & result.movie_id.isin(
        train.movie_id
    )
    assert (
        result.prediction.notna() == (has_known_ids & (result.split == "test"))
    ).all()
    scored = result.dropna()
    baseline_mae = (scored.rating - train.rating.mean()).abs().mean()
    assert run(recommenders.als_predict, folder).count() == len(scored)

    splits = frame(run(recommenders.als_compare_splits, folder)).set_index(
        "train_percent"
    )
    mae = (scored.rating - scored.prediction).abs().mean()
    expected = [
        len(result),
        len(train),
        len(result) - len(train),
        len(scored),
        mae,
        baseline_mae,
    ]
    assert splits.loc[70].tolist() == pytest.approx(expected, rel=1e-4)
    assert splits.n_train[90] / len(result) == pytest.approx(0.9, abs=0.03)


def test_held_out_predictions_beat_mean_baseline(run, tables):
    splits = frame(run(recommenders.als_compare_splits, tables))
    assert (splits.mae < splits.baseline_mae).all()


def test_grid_search_fits_each_candidate_with_its_own_hyperparameters(run, tables):
    ratings = load_usable_ratings(tables)
    grid = frame(run(recommenders.als_grid_search, tables))
    assert grid.validation_mae.nunique() == len(grid) == 12
    assert (grid.n_ratings == len(ratings)).all()
    assert grid.index[grid.is_best].tolist() == [grid.validation_mae.idxmin()]
    assert (grid.test_mae.notna() == grid.is_best).all()
    errors = grid.pivot(index="dimensions", columns="penalty", values="validation_mae")
    assert (errors[Decimal(2)] > errors[Decimal("0.1")]).all()


def test_best_model_beats_mean_baseline(run, tables):
    ratings = load_usable_ratings(tables)
    best_models = frame(run(recommenders.als_best_model, tables))
    assert sorted(zip(best_models.train_percent, best_models.iterations)) == [
        (70, 10),
        (90, 10),
    ]
    assert (
        best_models.test_mae.max()
        < (ratings.rating - ratings.rating.mean()).abs().mean()
    )


def test_tuning_does_not_leak_test_data(spark, awkward_tables):
    ratings = load_ratings(spark, awkward_tables)
    train, test = tuning.split_ratings(ratings, 70)
    corrupted = train.union(test.withColumn("rating", lit(1)))
    grid = [
        replace(NONNEGATIVE_ALS_SETTINGS, dimensions=dimensions)
        for dimensions in (2, 3)
    ]
    first, second = (
        frame(tuning.tune_on_split(df, 70, grid=grid)) for df in (ratings, corrupted)
    )
    assert np.allclose(first.validation_mae, second.validation_mae, atol=1e-4)
    assert first.test_mae.max() != pytest.approx(second.test_mae.max())


def test_recommender_job_covers_both_users_for_both_splits(run, folder):
    recs = frame(run(recommenders.movie_recommender_job, folder))
    feed = run_sql(folder, PARSED_RATINGS_SQL).df()
    groups = recs.sort_values("rank").groupby(["train_percent", "user_id"])
    assert set(groups.groups) == {(70, 10), (70, 12), (90, 10), (90, 12)}
    for _, user_recs in groups:
        assert user_recs["rank"].tolist() == list(range(1, 13))
        assert user_recs.score.is_monotonic_decreasing
        assert user_recs.movie_id.is_unique
    assert recs.movie_id.isin(feed.movie_id).all()


def test_recommender_job_tuned_and_untuned_models_beat_mean_baseline(run, tables):
    recs = frame(run(recommenders.movie_recommender_job, tables))
    feed = run_sql(tables, PARSED_RATINGS_SQL).df()
    baseline_mae = (feed.rating - feed.rating.mean()).abs().mean()
    assert (recs[["test_mae", "untuned_mae"]] < baseline_mae).all(axis=None)


def test_recommend_all_users_returns_top_k_from_saved_model(run, folder):
    ratings = load_usable_ratings(folder)
    result = run(recommenders.recommend_all_users, folder)
    recs = frame(result)
    assert_top_k(recs, *load_saved_factors(result))


def test_users_rate_recommended_movies_above_average(run, tables):
    recs = frame(run(recommenders.recommend_all_users, tables))
    ratings = load_usable_ratings(tables)
    assert recs.merge(ratings).rating.mean() > ratings.rating.mean()


def test_recommend_for_users_returns_top_k_for_selected_users(run, folder):
    result = run(recommenders.recommend_for_users, folder)
    recs = frame(result)
    users, movies = load_saved_factors(result)
    assert_top_k(recs, users[users.index.isin([10, 12])], movies)


def test_recommend_unseen_excludes_rated_movies(run, folder):
    ratings = load_usable_ratings(folder)
    result = run(recommenders.recommend_unseen_movies, folder)
    recs = frame(result)
    rated_by_user = ratings.groupby("user_id").movie_id.agg(set).to_dict()
    assert_top_k(recs, *load_saved_factors(result), barred=rated_by_user)


def test_recommendations_are_exact_across_blocks_and_shards(spark, either_layout):
    model = make_random_model(spark, n_users=70, n_movies=700)
    users, movies = split_factors(model.factors)
    # The first users have rated no movies; the last ones have rated nearly all or all of them.
    rated_by_user = {
        user: set(movies.index[: i**2 // 6]) for i, user in enumerate(users.index)
    }
    pairs = [
        (user, movie)
        for user, movie_ids in rated_by_user.items()
        for movie in movie_ids
    ]
    seen = create_small_df(spark, pairs, "user_id long, movie_id long")
    assert_top_k(
        frame(lists.recommend(model, 20, seen=seen)), users, movies, 20, rated_by_user
    )


def test_approx_recommendations_reach_90_percent_recall(run, folder):
    result = run(recommenders.approx_recommend_all_users, folder)
    recs = frame(result)
    users, movies = load_saved_factors(result)
    assert recs.groupby("user_id").movie_id.nunique().to_dict() == dict.fromkeys(
        users.index, 12
    )
    assert np.allclose(recs.score, brute_force.predict_ratings(recs, users, movies))
    assert recall_at_k(recs, users, movies) >= 0.9


@pytest.mark.parametrize("dimensions, scored_share", [(3, 0.05), (40, 0.5)])
def test_candidate_lists_adapt_to_dissimilar_user_factors(
    spark, dimensions, scored_share
):
    model = make_random_model(spark, n_users=300, n_movies=3000, dimensions=dimensions)
    candidate_lists = build_candidate_lists(model)
    assert (
        candidate_lists.movies.count()
        == candidate_lists.guides.size * candidate_lists.length
    )
    assert candidate_lists.scores_per_user < scored_share * 3000
    recs = frame(recommend_from_candidates(model, candidate_lists))
    assert len(recs) == 300 * 12
    assert recall_at_k(recs, *split_factors(model.factors)) >= 0.9


def test_cone_pruning_skips_most_pairs_and_returns_exact_top_k(monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(4000, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    pair_counts = []

    def dot_products_spy(query_factors, item_factors):
        pair_counts.append(len(query_factors) * len(item_factors))
        return query_factors @ item_factors.T

    monkeypatch.setattr(matching, "dot_products", dot_products_spy)
    block, shard = (
        pa.table({side: np.arange(4000), f"{side}_factor": list(vectors)})
        for side in ("seeker", "item")
    )
    matches = matching.match_tile(block, shard, 12, by_direction=True).to_pandas()
    expected = np.sort(vectors @ vectors.T)[:, :-13:-1]
    assert np.allclose(
        matches.pivot(index="seeker", columns="rank", values="score"), expected
    )
    assert sum(pair_counts) < 0.3 * 4000**2


def test_similar_movies_are_top_k_by_cosine_similarity(run, folder):
    ratings = load_usable_ratings(folder)
    similar = frame(run(recommenders.similar_movies, folder))
    factors = (
        pd.DataFrame(similar.factor.tolist(), index=similar.movie_id)
        .groupby(level=0)
        .first()
    )
    assert set(factors.index) == set(ratings.movie_id)
    unit_vectors = factors.div(np.linalg.norm(factors, axis=1), axis=0)
    self_matches = {movie: {movie} for movie in factors.index}
    assert_top_k(
        similar.drop(columns="factor"), unit_vectors, unit_vectors, barred=self_matches
    )


def test_zero_factor_has_zero_similarity(spark):
    factors = [
        ("movie", 1, 1, [0, 0]),
        ("movie", 2, 1, [3, 4]),
        ("movie", 3, 1, [0, -2]),
    ]
    similar = lists.similar_movies(
        FactorModel(create_small_df(spark, factors, FACTORS_SCHEMA), 2)
    )
    expected = [
        (1, 1, 0.0),
        (1, 2, 0.0),
        (2, 1, 0.0),
        (2, 2, -0.8),
        (3, 1, 0.0),
        (3, 2, -0.8),
    ]
    assert rows(similar, "movie_id", "rank", "similarity") == expected


def test_fold_in_computes_least_squares_factors_for_new_users(run, folder):
    ratings = load_usable_ratings(folder)
    factors = frame(run(recommenders.als_fold_in_new_users, folder))
    movies, new_users = (
        brute_force.get_factor_matrix(factors, kind) for kind in ("movie", "new_user")
    )
    feed = run_sql(folder, PARSED_RATINGS_SQL).df()
    new_ratings = feed[
        feed.movie_id.isin(ratings.movie_id) & ~feed.user_id.isin(ratings.user_id)
    ]
    counts = factors[factors.kind == "new_user"].set_index("id").n_ratings
    assert counts.to_dict() == new_ratings.user_id.value_counts().to_dict()
    assert np.allclose(
        new_users.sort_index(), brute_force.best_factors(new_ratings, "user_id", movies)
    )


def test_backtest_scores_hits_against_high_ratings_after_cutoff(run, folder):
    ratings = load_usable_ratings(folder)
    result = frame(run(recommenders.recommender_ranking_quality, folder))
    train = ratings[ratings.rated_at < recommenders.BACKTEST_CUTOFF]
    positives = ratings[
        (ratings.rated_at >= recommenders.BACKTEST_CUTOFF) & (ratings.rating >= 4)
    ]
    train_movies = set(train.movie_id)
    candidates = {
        user: train_movies - set(rated)
        for user, rated in train.groupby("user_id").movie_id
    }
    relevant = {
        user: relevant_movies
        for user, rated in positives.groupby("user_id").movie_id
        if (relevant_movies := set(rated) & candidates.get(user, set()))
    }
    assert sorted(result.user_id) == sorted(relevant)
    for user, n_relevant, recs, n_hits, precision, recall in result.itertuples(
        index=False
    ):
        assert set(recs) <= candidates[user]
        assert len(set(recs)) == len(recs) == min(12, len(candidates[user]))
        assert (n_relevant, n_hits) == (
            len(relevant[user]),
            len(relevant[user] & set(recs)),
        )
        assert (precision, recall) == (n_hits / 12, n_hits / n_relevant)


def test_backtest_recommendations_ignore_ratings_after_cutoff(spark, awkward_tables):
    ratings = load_ratings(spark, awkward_tables)
    cutoff = recommenders.BACKTEST_CUTOFF
    train = ratings.where(col("rated_at") < cutoff)
    train_recs = frame(lists.recommend(als.fit_factors(train), seen=train)).sort_values(
        "rank"
    )
    expected = train_recs.groupby("user_id").movie_id.agg(list)
    actual = rows(lists.backtest(ratings, cutoff), "user_id", "recommended")
    assert actual
    assert all(recs == expected[user] for user, recs in actual)


def test_user_segments_use_nearest_centroid_and_explain_variance(run, folder):
    ratings = load_usable_ratings(folder)
    result = frame(run(recommenders.user_taste_segments, folder))
    assert (
        dict(zip(result.user_id, result.n_ratings))
        == ratings.user_id.value_counts().to_dict()
    )
    factors = np.stack(result.factor)
    assigned_centroids = np.stack(result.centre)
    sq_distances = ((factors - assigned_centroids) ** 2).sum(axis=1)
    centroids = np.unique(assigned_centroids, axis=0)
    assert np.allclose(
        sq_distances, brute_force.squared_distances(factors, centroids).min(axis=1)
    )
    assert 5 <= len(centroids) == result.segment.nunique() <= 8
    assert sq_distances.sum() < 0.7 * ((factors - factors.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("k", [1, 70])
def test_top_rated_unseen_matches_sql_for_small_and_large_k(spark, awkward_tables, k):
    recs = recommend_top_rated_unseen(load_ratings(spark, awkward_tables), k)
    sql = TOP_RATED_UNSEEN_SQL.replace("rank <= 12", f"rank <= {k}")
    assert_matches_sql(recs, awkward_tables, sql)
