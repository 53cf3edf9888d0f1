"""A fastText-style classifier using averaged embeddings of hashed words and character n-grams.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016), with subword
features from Bojanowski et al. (2017). A text is represented by the mean of its feature embeddings,
which a linear softmax layer maps to probabilities for labels 0 and 1. Both layers are trained
jointly.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tickerlake.llm.arrays import softmax
from tickerlake.llm.sampling import sample_labelled_documents
from tickerlake.llm.subwords import Bags, SubwordFeaturizer
from tickerlake.llm.texts import iter_text_chunks

_SCORING_CHUNK_BYTES = 2 << 20
_EPSILON = 1e-20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for gradient descent on at most ``sample_bytes`` of labelled text.

    Each batch contains ``texts_per_label`` texts per label, so the classes are weighted equally.
    Training runs for ``epochs`` passes, or more if a small sample needs them to reach ``min_steps``.
    To limit overfitting, a feature's embedding stays zero until its accumulated gradient exceeds
    ``shrinkage`` standard errors. The bias is initialized from ``prior``.
    """

    sample_bytes: int = 24 << 20
    dimensions: int = 8
    texts_per_label: int = 8
    epochs: int = 2
    min_steps: int = 300
    embedding_rate: float = 30.0
    output_rate: float = 1.0
    bias_rate: float = 0.5
    shrinkage: float = 3.0
    prior: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model with one ``embeddings`` row per feature and a softmax output layer."""

    subwords: SubwordFeaturizer
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        featurizer: SubwordFeaturizer,
        config: TrainingConfig,
    ) -> "SubwordClassifier":
        """Train on a bounded sample of the documents whose ``label`` in ``labels`` is 0 or 1.

        The sample is deduplicated by text and label. With no labels, the model predicts the prior.
        """
        valid_labels = labels.filter(col("label").isin(0, 1))
        sample = sample_labelled_documents(
            documents, valid_labels, config.sample_bytes
        ).distinct()
        return cls.fit_sample(sample.toArrow().sort_by("text"), featurizer, config)

    @classmethod
    def fit_sample(
        cls, sample: pa.Table, featurizer: SubwordFeaturizer, config: TrainingConfig
    ) -> "SubwordClassifier":
        """Train on an Arrow table with ``text`` and ``label`` columns."""
        texts = sample["text"].combine_chunks()
        labels = sample["label"].to_numpy()
        optimizer = _AdaGradOptimizer(1 << featurizer.hash_bits, config)
        for batch_indices in _balanced_batches(labels, config):
            optimizer.step(
                featurizer.bags(texts.take(batch_indices)), labels[batch_indices]
            )
        return cls(
            featurizer,
            optimizer.embeddings(slice(None)),
            optimizer.output,
            optimizer.bias,
        )

    def probability(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text.

        Texts that are null or have no words are scored using only the bias. Averaging and the output
        layer are both linear, so only each embedding's contribution to the logit difference is sent
        to tasks.
        """
        featurizer = self.subwords
        feature_weights = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        intercept = self.bias[1] - self.bias[0]

        def score_texts(texts: pa.Array) -> pa.Array:
            margins = [np.empty(0)]
            for chunk in iter_text_chunks(
                [pa.record_batch({"text": texts})], _SCORING_CHUNK_BYTES
            ):
                bags = featurizer.bags(chunk["text"])
                margins.append(bags.average(feature_weights[bags.features]) + intercept)
            return pa.array(np.exp(-np.logaddexp(0, -np.concatenate(margins))))

        return arrow_udf(score_texts, "double")(make_valid_utf8(text))


def _balanced_batches(
    labels: np.ndarray, config: TrainingConfig
) -> Iterator[np.ndarray]:
    """Return row indices for class-balanced batches, reshuffling each label's rows on every pass."""
    rng = np.random.default_rng(config.seed)
    num_steps = max(
        config.min_steps, config.epochs * len(labels) // (2 * config.texts_per_label)
    )
    samples_per_label = num_steps * config.texts_per_label
    batches_by_label = []
    for label in np.unique(labels):
        indices = np.flatnonzero(labels == label)
        permutations = [
            rng.permutation(indices)
            for _ in range(samples_per_label // len(indices) + 1)
        ]
        batches_by_label.append(
            np.concatenate(permutations)[:samples_per_label].reshape(num_steps, -1)
        )
    return map(np.concatenate, zip(*batches_by_label, strict=True))


class _AdaGradOptimizer:
    """Stochastic gradient descent with adaptive learning rates (Duchi, Hazan and Singer, 2011).

    Embeddings use the dual-averaging form, in which each vector is computed from its own gradient
    accumulators. A step therefore updates only the features in its batch.
    """

    def __init__(self, num_features: int, config: TrainingConfig):
        dimensions = config.dimensions
        rng = np.random.default_rng(config.seed)
        self.output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(
            np.float32
        )
        self.bias = np.log([1 - config.prior, config.prior])
        self._training = config
        self._gradient_sums = np.zeros((num_features, dimensions), np.float32)
        self._square_sums = np.full(num_features, _EPSILON, np.float32)
        self._output_squares = self._bias_squares = _EPSILON
        self._slots = np.zeros(num_features, np.int64)

    def embeddings(self, features: np.ndarray | slice) -> np.ndarray:
        """Return the current embeddings for the given features."""
        gradient_sums = self._gradient_sums[features]
        std_errors = np.sqrt(self._square_sums[features])
        norms = np.sqrt(_squared_norms(gradient_sums) + _EPSILON)
        scale = np.maximum(1 / std_errors - self._training.shrinkage / norms, 0)
        return gradient_sums * (-self._training.embedding_rate * scale)[:, None]

    def step(self, bags: Bags, labels: np.ndarray) -> None:
        """Update both layers with one gradient step on the batch's cross-entropy loss."""
        features, inverse = self._distinct(bags.features)
        embeddings = self.embeddings(features)
        logits = np.column_stack(
            [bags.average(weights[inverse]) for weights in (embeddings @ self.output).T]
        )
        errors = softmax(logits + self.bias) - np.eye(2)[labels]
        # The errors for the two labels sum to zero, so only one needs to be backpropagated.
        feature_errors = np.bincount(inverse, bags.distribute(errors[:, 1])).astype(
            np.float32
        )
        logit_gradients = np.column_stack([-feature_errors, feature_errors])
        embedding_gradients = logit_gradients @ self.output.T
        output_gradient = embeddings.T @ logit_gradients
        bias_gradient = errors.sum(axis=0)

        self._gradient_sums[features] += embedding_gradients
        self._square_sums[features] += _squared_norms(embedding_gradients)
        self._output_squares += np.square(output_gradient).sum()
        self._bias_squares += np.square(bias_gradient).sum()
        self.output -= (
            self._training.output_rate * output_gradient / self._output_squares**0.5
        )
        self.bias -= self._training.bias_rate * bias_gradient / self._bias_squares**0.5

    def _distinct(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique features and their inverse indices, without sorting."""
        positions = np.arange(len(features))
        self._slots[features] = positions
        unique_features = features[self._slots[features] == positions]
        self._slots[unique_features] = positions[: len(unique_features)]
        return unique_features, self._slots[features]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
