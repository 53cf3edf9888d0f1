"""Queries that run each corpus operator with production settings on a directory of corpus tables.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``. When an operator
returns texts, ids or lists, its query reports counts and digests, which are cheap to store and
compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from tickerlake.llm import spans, toxicity
from tickerlake.llm.corpus import read_corpus_table
from tickerlake.llm.decontamination import find_benchmark_matches
from tickerlake.llm.language_id import train_language_model
from tickerlake.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tickerlake.llm.packing import pack_documents
from tickerlake.llm.pii import find_pii
from tickerlake.llm.quality_classifier import train_quality_classifier
from tickerlake.llm.quality_rules import apply_quality_rules
from tickerlake.llm.repeated_spans import remove_repeated_spans
from tickerlake.llm.subword_classifier import SubwordClassifier
from tickerlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    build_seed_examples,
)

QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Hostname keywords that indicate advertising, adult, gambling and spam sites.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality. The 20% marked ``held_out`` are excluded from training."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    model = train_quality_classifier(documents, read_training_labels(spark, sf_dir))
    return _predict(documents, model, QUALITY_THRESHOLD)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    matches = find_benchmark_matches(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )
    n_hit = spans.covered(col("hit_spans"))
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return matches.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked ``held_out`` are excluded from training."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    held_out = _fold_id(4) == 2
    prediction = train_language_model(documents.filter(~held_out)).identify(col("text"))
    return documents.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. The 20% marked ``held_out`` are excluded from training."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    model = toxicity.train_toxicity_classifier(
        documents, read_training_labels(spark, sf_dir)
    )
    return _predict(documents, model, toxicity.THRESHOLD)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with a count for each base kind."""

    def format_spans(pii_spans: Column) -> Column:
        entries = transform(
            pii_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda s: s["kind"] == kind)).cast("long")

    base_spans = F.filter("spans", lambda s: s["is_base"])
    return find_pii(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document against the base rules and the thresholds calibrated for its language."""
    results = apply_quality_rules(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
        stratum="lang",
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *metric_cols, "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return group_near_duplicates(documents, SimilarityConfig(shingle_words=4))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in training sequences of up to 4096 tokens."""
    return build_training_sequences(read_corpus_table(spark, sf_dir, "documents")).drop(
        "ids"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by rule or by a model seeded from the crawl."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    classified = classify_urls(
        pages, build_seed_examples(pages, URL_RULES, UNWANTED_HOST_WORDS), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "rejection"
    )


def repeated_span_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report how much was removed per document."""
    return remove_repeated_spans(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        spans.covered(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the labels for classifier training, excluding the 20% held out for testing."""
    return read_corpus_table(spark, sf_dir, "labels").filter(_fold_id(5) != 0)


def build_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the word-level tokenizer in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = pack_documents(documents, tokenizer_path, END_OF_DOCUMENT, word_level=True)
    source_cols = ("doc_id", "start", "length")
    return chunks.select(
        *source_cols,
        crc32("ids").alias("ids_crc32"),
        *chunks.drop(*source_cols).columns,
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _predict(
    documents: DataFrame, model: SubwordClassifier, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id",
        (_fold_id(5) == 0).alias("held_out"),
        model.probability(col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
