"""Tests for the quality and toxicity classifiers: held-out accuracy, label leakage and determinism."""

import zlib

import numpy as np
import pytest

from shelfrank.llm import queries
from shelfrank.llm.ftrl import FtrlOptimizer
from shelfrank.llm.labels import sample_training_examples
from shelfrank.llm.quality_classifier import fit_quality_model
from shelfrank.llm.toxicity import fit_toxicity_model
from tests.llm.support import documents, make_edge_case_rows, random_text
from tests.support import sort_rows, collect_sorted


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_recall_is_high_for_both_classes(spark, data_dir, query, label):
    folder = data_dir.replace("sf0.01", "sf0.1")
    scores = query(spark, folder).toPandas()
    assert (
        scores.held_out == scores.doc_id.map(held_out)
    ).all() and scores.score.between(0, 1).all()
    eval_set = scores[scores.held_out].merge(
        spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    )
    assert (eval_set.predicted == eval_set[label]).groupby(
        eval_set[label]
    ).mean().min() >= 0.95


def test_training_sample_is_capped_and_excludes_held_out_null_and_conflicting_labels(
    spark,
):
    train_ids = [doc_id for doc_id in range(40) if not held_out(doc_id)]
    conflicting_id, unlabelled_id = train_ids[:2]
    label_rows = [
        (doc_id, None if doc_id == unlabelled_id else 1) for doc_id in range(40)
    ] * 2 + [(conflicting_id, 0), (None, 1)]
    docs = documents(
        spark, [(doc_id, text) for doc_id in [*range(40), None] for text in ("a", None)]
    )
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    assert [
        row[0]
        for row in collect_sorted(sample_training_examples(docs, labels, "quality"))
    ] == train_ids[2:]
    assert (
        sample_training_examples(docs, labels, "quality", max_examples=5).count() == 5
    )


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_fit_is_deterministic_and_scores_edge_case_rows_by_text_only(spark, fit):
    # "zorgle" is a synthetic marker for the positive class.
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 9)}{' zorgle' * (doc_id % 5 == 0)} {random_text(-doc_id, 9)}",
        )
        for doc_id in range(300)
    ]
    rows += [*make_edge_case_rows(), (5000, rows[0][1])]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1200)], "doc_id long, y int"
    )
    docs = documents(spark, rows)
    first_run, second_run = (
        fit(sample_training_examples(df, labels, "y")).score(df)
        for df in (docs, docs.repartition(7))
    )
    scores = collect_sorted(first_run.select("doc_id", "score"))
    assert scores == collect_sorted(second_run.select("doc_id", "score"))
    assert [row[:1] for row in scores] == sort_rows(row[:1] for row in rows)
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[5000] == dict(scores)[0] > dict(scores)[1]
    )


def test_ftrl_learns_signal_and_keeps_noise_weights_at_zero():
    rng = np.random.default_rng(1)
    optimizer = FtrlOptimizer(l1=4.0)
    state = np.zeros((2, 500))
    labels = rng.integers(2, size=1000)
    optimizer.learn(
        state,
        (
            ((np.array([label, rng.integers(2, 500)]), np.ones(2)), label)
            for label in labels
        ),
    )
    weights = optimizer.weights(state)
    assert weights[0] < -3 and weights[1] > 3 and not weights[2:].any()
