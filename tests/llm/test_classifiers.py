"""Tests for the quality and toxicity classifiers on held-out rows. The insults are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.compare import read_input_records, to_records, get_sample_dir, values
from tests.llm.corpora import corpus, make_edge_case_rows, random_text
from tickerlake.llm import quality_classifier, toxicity
from tickerlake.llm.queries import quality_scores, toxicity_scores
from tickerlake.llm.sampling import sample_labelled_documents

INSULTS = ("blorgwump", "snazzlefink", "quibbleguz")
MISSPELLED_INSULTS = ("bloorgwump", "SNAZZLEF1NK", "quibleguzz")


def make_text_with_words(seed, extra_words):
    words = random_text(seed, 60).split() + random.Random(seed).choices(
        extra_words, k=3
    )
    return " ".join(random.Random(seed).sample(words, len(words)))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (n, make_text_with_words(n, INSULTS) if n % 4 == 0 else random_text(n, 63))
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 1),
        (None, 1),
        (9000, 0),
        (1, None),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    return toxicity.train_toxicity_classifier(
        corpus(spark, rows + make_edge_case_rows()), labels_df
    )


def test_drops_unseen_misspellings_and_keeps_edge_case_rows(spark, toxicity_model):
    toxic_rows = [
        (n, make_text_with_words(n, MISSPELLED_INSULTS)) for n in range(1000, 1040)
    ]
    clean_rows = [
        (n, random_text(n, 63)) for n in range(2000, 2040)
    ] + make_edge_case_rows()
    docs = corpus(spark, toxic_rows + clean_rows)
    filtered_df = toxicity.drop_toxic(docs, toxicity_model)
    assert filtered_df.columns == docs.columns
    is_toxic = col("doc_id").between(1000, 1999).eqNullSafe(True)
    assert values(filtered_df.filter(~is_toxic), "doc_id") == values(
        corpus(spark, clean_rows), "doc_id"
    )
    assert filtered_df.filter(is_toxic).count() <= 0.1 * len(toxic_rows)


def test_score_is_softmax_of_full_text_mean_embedding(spark, toxicity_model):
    text = f"{random_text('start', 5000)} {' '.join(INSULTS * 20)}"
    bags = toxicity.FEATURES.bags(pa.array([text]))
    feature_counts = np.bincount(bags.places)[bags.entries]
    mean_embedding = (
        feature_counts @ toxicity_model.embeddings[bags.features] / bags.sizes[0]
    )
    exp_logits = np.exp(mean_embedding @ toxicity_model.output + toxicity_model.bias)
    score = (
        corpus(spark, [(1, text)])
        .select(toxicity_model.probability(col("text")))
        .first()[0]
    )
    assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-4)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_scores_default_to_prior_without_labels(spark, rows):
    docs = corpus(spark, rows)
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    training_config = replace(quality_classifier.TRAINING, prior=0.7)
    model = quality_classifier.train_quality_classifier(
        docs, labels_df, training_config
    )
    scores = [row[0] for row in docs.select(model.probability(col("text"))).collect()]
    assert scores == pytest.approx([0.7] * len(rows))


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = (
        [(n, random_text(n, 20)) for n in range(3000)]
        + [(3000, "x" * 50_000)]
        + [(0, random_text(0, 20))]
    )
    docs = corpus(spark, rows)
    labels_df = docs.select("doc_id", (col("doc_id") % 100 == 0).alias("label"))
    sample = values(sample_labelled_documents(docs, labels_df, 40_000), "label", "text")
    assert sample == values(
        sample_labelled_documents(docs.repartition(5), labels_df, 40_000),
        "label",
        "text",
    )
    assert 12_000 < sum(len(text.encode()) for _, text in sample) <= 40_000
    assert sum(is_minority for is_minority, _ in sample) == 30


@pytest.mark.parametrize(
    ("query", "column", "threshold"),
    [(quality_scores, "quality", 0.3), (toxicity_scores, "toxic", 0.5)],
)
def test_held_out_accuracy_on_sample_corpus(spark, query, column, threshold):
    sample_dir = get_sample_dir("sf0.1")
    true_labels = {
        row["doc_id"]: row[column] for row in read_input_records(sample_dir, "labels")
    }
    predictions = to_records(query(spark, sample_dir))
    assert len(predictions) == len(read_input_records(sample_dir, "documents"))
    assert all(
        row["predicted"] == (threshold <= row["score"] <= 1) for row in predictions
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in predictions
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out_rows]) > 0.9
