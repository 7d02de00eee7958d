"""Test text statistics against hand-computed values, recovery of a known rule, and held-out accuracy."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from odflow.llm import queries
from odflow.llm.quality import STATISTICS, fit_quality, score_quality, text_statistics
from odflow.llm.rules import fit_rules
from odflow.llm.training import sigmoid, fit_logistic, labelled_texts
from odflow.sources.tables import read_table, create_small_df
from tests.llm.building import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_sample_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values(spark):
    text = "go go go go\n# 12 É.\n\ngo go go go"
    [row] = text_statistics(documents(spark, [(1, text)])).collect()
    byte_fractions = [16 / 33, 2 / 33, 2 / 33, 1 / 33, 1 / 33]
    assert list(row[1:]) == pytest.approx(
        [11, 2, 11 / 3, *byte_fractions, 2 / 11, 6 / 11, 7 / 11, 3 / 9, 1 / 3, 2 / 3]
    )


def test_lasso_solution_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 12)) < 0.3
    labels = rng.random(2000) < sigmoid(3 * features[:, 0] - 2.0 * features[:, 1])
    intercept, weights = fit_logistic(features, labels, lasso=25)
    gradient = (labels - sigmoid(intercept + features @ weights)) @ features
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([25, -25], abs=0.1)
    assert np.abs(gradient[2:]).max() < 25


def test_learns_known_conjunction_and_scores_without_python_udf(spark, capsys):
    rng = np.random.default_rng(2)
    train_features, test_features = (
        {name: rng.random(2000) for name in "abcd"} for _ in range(2)
    )
    labels = ((train_features["a"] > 0.4) & (train_features["b"] <= 0.7)).astype(int)
    model = fit_rules(train_features, labels, n_trees=20, depth=3, lasso=2)
    assert len(model.weights) <= 10
    test_df = spark.createDataFrame(pa.table(test_features)).repartition(2)
    scored_df = test_df.withColumn("p", model.probability())
    assert scored_df.filter("(p > 0.5) != (a > 0.4 and b <= 0.7)").count() < 10
    scored_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_training_uses_bounded_sample_of_valid_labels(spark):
    docs_df = documents(
        spark, [(n, str(n)) for n in range(50)] + [(1, "0 comes first")]
    )
    label_rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 2), (None, 0)]
    labels_df = create_small_df(spark, label_rows, LABELS_SCHEMA)
    assert to_multiset(
        labelled_texts(docs_df, labels_df, "quality", 10)
    ) == to_multiset([(1, 1, "0 comes first")])
    full_labels_df = create_small_df(
        spark, [(n, n % 2) for n in range(50)], LABELS_SCHEMA
    )
    sample = to_multiset(labelled_texts(docs_df, full_labels_df, "quality", 10))
    assert len(sample) == 10
    assert sample == to_multiset(
        labelled_texts(docs_df, full_labels_df.repartition(7), "quality", 10)
    )


def test_training_excludes_held_out_labels(spark, tables):
    train_ids = {row.doc_id for row in queries.training_labels(spark, tables).collect()}
    assert train_ids == {
        n for n, _ in read_sample_rows(tables, "labels") if zlib.crc32(b"%d" % n) % 5
    }


@pytest.mark.parametrize(
    "labels", [[], [(9001, 0), (9004, 1)]], ids=["no labels", "too few"]
)
def test_scores_edge_cases_and_long_texts(spark, labels):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (1, generate_text(random.Random(1), 300_000))]
    )
    model = fit_quality(docs_df, create_small_df(spark, labels, LABELS_SCHEMA))
    scored_by_id = {row.doc_id: row for row in score_quality(docs_df, model).collect()}
    assert {row.score for row in scored_by_id.values()} == {0.5}
    assert {scored_by_id[n][name] for n in (9001, 9002) for name in STATISTICS} == {0}
    assert scored_by_id[1].n_words == 300_000
    assert score_quality(documents(spark, []), model).collect() == []


def test_accuracy_on_held_out_documents(spark, large_tables):
    labels_df = read_table(spark, large_tables, "labels")
    scored_df = queries.quality_classifier(spark, large_tables)
    held_out_df = scored_df.join(labels_df, "doc_id").filter("held_out")
    confusion_matrix = to_multiset(held_out_df.select("quality", "predicted"))
    assert confusion_matrix[0, 1] < 0.03 * confusion_matrix[0, 0]
    assert confusion_matrix[1, 0] < 0.01 * confusion_matrix[1, 1]
