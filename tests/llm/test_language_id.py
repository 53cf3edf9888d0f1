"""Tests for language identification against a reference backoff model and on held-out rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col

from tests.compare import read_input_records, to_records, get_sample_dir
from tests.llm.corpora import corpus, make_edge_case_rows, random_text
from tickerlake.llm.language_id import train_language_model
from tickerlake.llm.queries import document_languages

ALPHABETS = {"aa": "abcdeé", "bb": "cdefgh", "cc": "абвгде"}


def features(word, order):
    padded = f"<{word}>"
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def split_words(text):
    return regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())


def reference_backoff_prediction(training_rows, text):
    counts = defaultdict(Counter)
    for _, example, language in training_rows:
        for word in split_words(example):
            for order in range(6):
                counts[language, order].update(features(word, order))

    def get_log_frequencies(feature, order):
        counters = (counts[language, order] for language in ALPHABETS)
        return [
            math.log(counter[feature] / counter.total() or 1e-7) for counter in counters
        ]

    def score_word(word):
        for order in (0, 5, 4, 3, 2, 1):
            known_features = [
                f
                for f in features(word, order)
                if any(counts[lang, order][f] for lang in ALPHABETS)
            ]
            if known_features:
                return np.mean(
                    [get_log_frequencies(feature, order) for feature in known_features],
                    axis=0,
                )

    likelihoods = np.exp(
        np.mean([score_word(word) for word in split_words(text)], axis=0)
    )
    return list(ALPHABETS)[likelihoods.argmax()], likelihoods.max() / likelihoods.sum()


def identify(spark, training_rows, rows):
    model = train_language_model(
        spark.createDataFrame(training_rows, "doc_id long, text string, lang string")
    )
    predictions_df = corpus(spark, rows).select("text", model.identify(col("text")))
    return {text: tuple(prediction) for text, prediction in predictions_df.collect()}


def test_scores_match_reference_backoff(spark):
    training_rows = [
        (
            10 * language_index + example_index,
            random_text((language, example_index), 40, alphabet),
            language,
        )
        for language_index, (language, alphabet) in enumerate(ALPHABETS.items())
        for example_index in range(3)
    ]
    texts = [
        random_text("new", 6, alphabet)
        for alphabet in (*ALPHABETS.values(), "cde", "xyzé")
    ]
    texts += [
        training_rows[0][1][:30].upper(),
        f"«{training_rows[8][1][:20]}»—12 {training_rows[4][1][:9]}",
    ]
    ignored_rows = [
        training_rows[0],
        (None, "zzz", "dd"),
        (99, "zzz", None),
        (98, None, "aa"),
    ]
    predictions = identify(
        spark, training_rows + ignored_rows, [*enumerate(texts), *make_edge_case_rows()]
    )
    for text in texts:
        language, score = reference_backoff_prediction(training_rows, text)
        assert predictions[text] == (language, pytest.approx(score, rel=1e-4))
    for text, (language, score) in predictions.items():
        assert (language == "und") == (score == 0) == (not split_words(text))


def test_empty_tables(spark):
    assert identify(spark, [], [(1, "some text")]) == {"some text": ("und", 0.0)}
    assert identify(spark, [(1, "some text", "en")], []) == {}


def test_held_out_accuracy_on_sample_corpus(spark):
    sample_dir = get_sample_dir("sf0.01")
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_input_records(sample_dir, "documents")
    }
    held_out_rows = [
        row
        for row in to_records(document_languages(spark, sample_dir))
        if row["held_out"]
    ]
    assert len(held_out_rows) > 200
    assert (
        np.mean(
            [row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out_rows]
        )
        > 0.98
    )
