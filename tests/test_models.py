"""Tests for the models against reference solutions and held-out data."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from odflow.graph.sql import ZONE_MOVES
from odflow.models import embeddings, forecasts, queries, sql, zones
from odflow.models.decomposition import decompose_matrices
from odflow.models.gravity import gravity_model
from odflow.operators.endpoints import endpoint_flows
from odflow.operators.transitions import municipal_moves
from odflow.plans.networks import municipal_tally
from odflow.sources.tables import read_pings, read_table, create_small_df
from tests.building import DAY, A, B, make_df, ping, make_pings_df
from tests.comparing import assert_same_rows, rows_of, run_sql, run_sql_to_pandas

LAST_WEEK = dt.date(2021, 1, 22)


@pytest.mark.parametrize("folder", ["tables", "awkward"])
def test_gravity_fit_solves_likelihood_equations(spark, request, folder):
    folder = request.getfixturevalue(folder)
    pairs = run_sql_to_pandas(folder, sql.GRAVITY_OBSERVATIONS)
    fit = queries.gravity_model(spark, folder).toPandas()
    assert list(fit.term) == [
        "intercept",
        "source_population",
        "target_population",
        "distance",
    ]
    assert set(fit.n_pairs) == {len(pairs)}
    x = np.column_stack(
        [np.ones(len(pairs)), np.log(pairs[["of_source", "of_target", "km"]])]
    )
    np.testing.assert_allclose(
        np.exp(x @ fit.estimate) @ x, pairs.n_moves @ x, rtol=1e-9
    )


def test_gravity_fit_returns_null_estimates_for_too_few_municipalities(spark, golden):
    municipalities = [
        ("09002", "a", "s", 10, 1.0, 1.0),
        ("09003", "b", "s", 20, 2.0, 2.0),
    ]
    fit = gravity_model(
        municipal_moves(golden), make_df(spark, "municipalities", municipalities)
    )
    assert set(rows_of(fit, "estimate", "n_pairs")) == {(None, 2)}


def test_gravity_fit_logs_non_convergence_and_returns_nan(spark, awkward, caplog):
    moves = municipal_moves(read_pings(spark, awkward))
    fit = gravity_model(
        moves, read_table(spark, awkward, "municipalities"), most_passes=1
    )
    assert fit.where("isnan(estimate)").count() == 4
    assert "not converged" in caplog.text


def assert_matches_direct_decomposition(
    tables_dir: str, loadings, patterns=None
) -> None:
    flows = run_sql_to_pandas(tables_dir, sql.ENDPOINT_FLOWS_BETWEEN)
    matrix = flows.pivot_table(
        "peso", ["date", "band_no"], ["source", "target"], fill_value=0
    )
    u, sigma, vt = np.linalg.svd(matrix, full_matrices=False)
    loadings_pdf = loadings.toPandas()
    np.testing.assert_allclose(
        loadings_pdf.groupby("component").singular_value.first(), sigma[:3]
    )
    vectors = loadings_pdf.pivot(
        index=["date", "band_no"], columns="component", values="loading"
    )
    signs = np.sign((vectors.to_numpy() * u[:, :3]).sum(axis=0))
    np.testing.assert_allclose(vectors, u[:, :3] * signs, atol=1e-6)
    if patterns is not None:
        weights = patterns.toPandas().pivot_table(
            "weight", ["source", "target"], "component"
        )
        np.testing.assert_allclose(weights, vt[:3].T * signs, atol=1e-6)


def test_decomposition_on_sample_tables(spark, tables):
    assert_matches_direct_decomposition(
        tables, queries.od_matrix_decomposition(spark, tables)
    )


@pytest.mark.parametrize("dense_slices", [1000, 0], ids=["dense", "iterative"])
def test_dense_and_iterative_solvers_match_reference_svd(spark, awkward, dense_slices):
    flows = endpoint_flows(read_pings(spark, awkward))
    result = decompose_matrices(flows, dense_slices=dense_slices)
    assert_matches_direct_decomposition(awkward, result.loadings, result.patterns)


def test_rank_one_matrix_has_one_component(spark):
    rows = [
        (DAY, band, "a", target, n)
        for band, n in ((1, 3), (2, 4))
        for target in "abcde"
    ]
    schema = "date date, band_no int, source string, target string, peso bigint"
    loadings = decompose_matrices(create_small_df(spark, rows, schema)).loadings
    np.testing.assert_allclose(
        rows_of(loadings.drop("date")), [(1, 1, 10, 0.6), (2, 1, 10, 0.8)]
    )


@pytest.mark.parametrize("folder", ["tables", "large_tables"])
def test_next_municipality_prediction_outperforms_population_baseline(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    held_out = run_sql(folder, sql.HELD_OUT_MOVES)
    result = queries.next_municipality_prediction(spark, folder)
    assert_same_rows(result.drop("predicted"), held_out.drop_columns("baseline"))
    merged = result.toPandas().merge(held_out.to_pandas())
    assert merged.predicted.notna().all()
    assert (merged.predicted == merged.target).mean() > (
        merged.baseline == merged.target
    ).mean() + 0.05


@pytest.mark.parametrize("folder", ["awkward", "large_tables"])
def test_every_source_has_forecast_in_valid_range(spark, request, folder):
    folder = request.getfixturevalue(folder)
    held_out = run_sql(folder, sql.HELD_OUT_DEPARTURES)
    result = queries.departure_forecast(spark, folder)
    assert_same_rows(result.drop("forecast"), held_out.drop_columns("baseline"))
    assert result.toPandas().forecast.between(0, 1e6).all()


def test_forecasts_outperform_per_source_mean_baseline(spark, large_tables):
    result = queries.departure_forecast(spark, large_tables).toPandas()
    merged = result.merge(run_sql_to_pandas(large_tables, sql.HELD_OUT_DEPARTURES))
    error, baseline_error = (
        np.linalg.norm(merged[c] - merged.actual) for c in ("forecast", "baseline")
    )
    assert error < 0.85 * baseline_error


def test_held_out_week_does_not_leak_into_predictions(spark, tables):
    pings = read_pings(spark, tables)
    last_week = pings.where(F.col("date") >= LAST_WEEK)
    extra_pings = last_week.withColumns(
        {"caid": F.concat("caid", F.lit("+")), "cve_ent": F.lit(9)}
    )
    original, perturbed = (
        forecasts.predict_next_municipality(p)
        for p in (pings, pings.union(extra_pings))
    )
    assert_same_rows(perturbed.where(~F.col("caid").endswith("+")), original)
    original, perturbed = (
        forecasts.forecast_departures(municipal_tally(p))
        for p in (pings, pings.union(extra_pings))
    )
    assert_same_rows(perturbed.drop("actual"), original.drop("actual"))


def test_prediction_falls_back_to_source_without_training_data(golden):
    predictions = rows_of(
        forecasts.predict_next_municipality(golden), "source", "predicted"
    )
    assert predictions and all(source == predicted for source, predicted in predictions)


@pytest.mark.parametrize("folder", ["tables", "awkward"])
def test_zone_rhythm_clusters_are_compact_and_converged(spark, request, folder):
    folder = request.getfixturevalue(folder)
    counts = run_sql_to_pandas(folder, sql.ZONE_VISITS)
    visits = counts.pivot_table("n_visits", "cvegeo", "band_no").fillna(0)
    result = (
        queries.zone_rhythm_clusters(spark, folder).toPandas().sort_values("cvegeo")
    )
    weights = visits.sum(axis=1).to_numpy()
    assert list(zip(result.cvegeo, result.n_visits)) == list(zip(visits.index, weights))
    assert set(result.cluster) == set(range(6))

    profiles = visits.to_numpy() / weights[:, None]
    labels = result.cluster.to_numpy()
    centroids = np.array(
        [np.average(profiles, 0, weights * (labels == k)) for k in range(6)]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    within_sq_distances = sq_distances[np.arange(len(labels)), labels]
    total_sq_distances = ((profiles - np.average(profiles, 0, weights)) ** 2).sum(
        axis=1
    )
    assert (within_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert weights @ within_sq_distances <= 0.5 * weights @ total_sq_distances


def test_zones_with_identical_visit_profiles_form_one_cluster(spark):
    pings = make_pings_df(spark, [ping("d", A, "07:00"), ping("d", B, "08:00")])
    assert rows_of(zones.zone_rhythm_clusters(pings)) == [(A, 1, 0), (B, 1, 0)]


def test_land_use_classifier_outperforms_majority_class_baseline(spark, large_tables):
    result = queries.land_use_classifier(spark, large_tables)
    assert_same_rows(
        result.drop("predicted"), run_sql(large_tables, sql.ZONES_WITH_PINGS)
    )
    predictions = result.toPandas()
    assert set(predictions.predicted) <= set(predictions.land_use.dropna())
    eval_set = predictions[predictions.land_use.notna() & (predictions.n_pings >= 50)]
    baseline_accuracy = eval_set.land_use.value_counts(normalize=True).max()
    assert (eval_set.predicted == eval_set.land_use).mean() > baseline_accuracy + 0.15


def test_zone_label_does_not_leak_into_its_own_prediction(spark, awkward):
    pings = read_pings(spark, awkward)
    census_zones = read_table(spark, awkward, "census_zones")
    is_test_zone = F.col("cvegeo") == A
    predictions = set()
    for label in ("residential", "leisure", "unheard of", None):
        relabelled = F.when(is_test_zone, F.lit(label)).otherwise(F.col("land_use"))
        result = zones.classify_land_use(
            pings, census_zones.withColumn("land_use", relabelled)
        )
        predictions.add(result.where(is_test_zone).first().predicted)
    assert predictions in ({"residential"}, {"leisure"})


def test_prediction_is_null_for_the_only_labelled_zone(spark):
    census_zones = make_df(spark, "census_zones", [(A, 1, "leisure"), (B, 1, None)])
    pings = make_pings_df(spark, [ping(None, A, 0), ping("d", B, 9)])
    result = zones.classify_land_use(pings, census_zones)
    assert rows_of(result) == [(A, 1, "leisure", None), (B, 1, None, "leisure")]


def test_embeddings_predict_future_links(spark, large_tables):
    train_pings = read_pings(spark, large_tables).where(F.col("date") < LAST_WEEK)
    embeddings_df = embeddings.zone_embeddings(train_pings)
    embeddings_pdf = embeddings_df.toPandas()
    vectors = pd.DataFrame(list(embeddings_pdf.embedding), embeddings_pdf.cvegeo)
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1)

    moves = run_sql_to_pandas(large_tables, ZONE_MOVES)
    link_keys = [
        tuple(sorted(endpoints)) for endpoints in zip(moves.source, moves.target)
    ]
    new_links = moves[
        moves.groupby(pd.Series(link_keys)).date.transform("min") >= LAST_WEEK
    ]
    new_links = new_links[
        new_links.source.isin(vectors.index) & new_links.target.isin(vectors.index)
    ]
    sources = vectors.loc[new_links.source].to_numpy()
    targets = vectors.loc[new_links.target].to_numpy()
    negatives = np.random.default_rng(0).permutation(targets)
    assert (
        (sources * targets).sum(axis=1) > (sources * negatives).sum(axis=1)
    ).mean() > 0.7

    zone = embeddings_pdf.cvegeo[embeddings_pdf.n_contexts.idxmax()]
    nearest = (vectors @ vectors.loc[zone]).drop(zone).nlargest(3)
    similar = embeddings.similar_zones(embeddings_df, zone, 3).collect()
    assert [row.cvegeo for row in similar] == list(nearest.index)
