"""Sample training data within a hard size limit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    log2,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from tickerlake.llm.corpus import select_keyed_texts
from tickerlake.sources.scratch import materialize

_ROW_OVERHEAD_BYTES = 64
_TIERS_PER_HALVING = 32
_BUDGET_TO_MAX_DOC_RATIO = 8


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_bytes: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a random sample of whole documents, up to ``max_bytes`` total.

    ``labels`` has ``doc_id`` and ``label`` columns. The byte budget is split equally across labels,
    so rare classes are sampled at a higher rate. Texts that would use more than an eighth of their
    label's budget are excluded. Sampling is deterministic by id and independent of partitioning.

    Null ids and labels are ignored, and null texts are treated as empty. Duplicate ids count once,
    with their maximum label.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    texts = select_keyed_texts(documents).drop("key")
    row_bytes = octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES
    candidates = materialize(
        texts.select("doc_id", row_bytes.alias("size"))
        .unionByName(valid_labels, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"), F.max("size").alias("size"))
        .dropna()
    )
    bytes_per_label = max_bytes // max(candidates.select("label").distinct().count(), 1)
    # Each sampled row's overhead counts against the budget, which bounds the number of broadcast ids.
    sampled_ids = broadcast(_sample_within_budget(candidates, bytes_per_label))
    sample = texts.join(sampled_ids, "doc_id").dropDuplicates(["doc_id"])
    return sample.select(make_valid_utf8("text").alias("text"), "label")


def _sample_within_budget(candidates: DataFrame, bytes_per_label: int) -> DataFrame:
    """Hash documents into geometrically growing tiers, and keep tiers while they fit the budget."""
    uniform = (shiftrightunsigned(xxhash64("doc_id"), 11) + 1) / float(1 << 53)
    tiered = candidates.filter(
        col("size") * _BUDGET_TO_MAX_DOC_RATIO <= bytes_per_label
    ).withColumn("tier", floor(log2(uniform) * _TIERS_PER_HALVING))
    selected_tiers = (
        tiered.groupBy("label", "tier")
        .agg(F.sum("size").alias("bytes"))
        .withColumn(
            "bytes", F.sum("bytes").over(Window.partitionBy("label").orderBy("tier"))
        )
        .filter(col("bytes") <= bytes_per_label)
    )
    sample = tiered.join(broadcast(selected_tiers), ["label", "tier"], "semi")
    return sample.select("doc_id", "label")
