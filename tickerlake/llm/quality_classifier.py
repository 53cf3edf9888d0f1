"""Text quality classification using supervised subword embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerlake.llm.subword_classifier import SubwordClassifier, TrainingConfig
from tickerlake.llm.subwords import SubwordFeaturizer
from tickerlake.llm.texts import WHITE_SPACE

# Preserve case, punctuation and word order because they are quality signals.
FEATURES = SubwordFeaturizer(
    WHITE_SPACE, fold_case=False, ngram_sizes=range(2, 5), word_pairs=True
)
TRAINING = TrainingConfig(sample_bytes=16 << 20, epochs=1, min_steps=200, shrinkage=3.5)


def train_quality_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TRAINING
) -> SubwordClassifier:
    """Train a classifier that predicts the ``probability`` that a text is high quality.

    ``labels`` maps ``doc_id`` to a ``quality`` of 1 (high) or 0 (low). Training uses at most
    ``config.sample_bytes`` of labeled documents; scoring uses the full text.

    Null labels and ids are ignored, and duplicate rows count once. Null or empty texts are scored
    using only the model's bias. With no labels or no documents, every text scores ``config.prior``.
    """
    training_labels = labels.select("doc_id", col("quality").alias("label"))
    return SubwordClassifier.fit(documents, training_labels, FEATURES, config)
