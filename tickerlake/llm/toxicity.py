"""Toxic document detection using bags of subword embeddings.

The model generalizes to unseen misspelled, inflected or masked insults because they share most of
their character n-grams, and therefore embeddings, with insults in the training data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerlake.llm.subword_classifier import SubwordClassifier, TrainingConfig
from tickerlake.llm.subwords import SubwordFeaturizer
from tickerlake.llm.texts import NOT_ALPHANUMERIC

THRESHOLD = 0.5

# Ignore case and punctuation, which only obfuscate words in this task.
FEATURES = SubwordFeaturizer(
    NOT_ALPHANUMERIC, fold_case=True, ngram_sizes=range(3, 6), padding=500
)
# A few percent of the words must outweigh the rest, which requires a few large-norm embeddings.
# Keep the bias low so that out-of-distribution text is classified as non-toxic.
TRAINING = TrainingConfig(embedding_rate=200.0, bias_rate=0.3, prior=0.05)


def train_toxicity_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TRAINING
) -> SubwordClassifier:
    """Train a classifier whose ``probability`` estimates how likely a text is to be toxic.

    ``labels`` maps each ``doc_id`` to a ``toxic`` label (1 or 0). Training uses at most
    ``config.sample_bytes`` of labelled text; scoring uses every word of a text.

    Null labels and ids are ignored, and duplicate rows count once. Null or empty text is scored
    from the bias alone. With no labels or no documents, every text scores ``config.prior``.
    """
    targets = labels.select("doc_id", col("toxic").alias("label"))
    return SubwordClassifier.fit(documents, targets, FEATURES, config)


def drop_toxic(
    documents: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores below ``threshold``, with all columns and without a shuffle."""
    return documents.filter(model.probability(col("text")) < threshold)
