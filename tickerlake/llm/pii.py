"""Weakly supervised PII detection and redaction using only built-in Spark functions.

Regex patterns generate candidate spans. Valid email addresses, IP addresses, card numbers and
international phone numbers are base spans and are always accepted. Labeling functions vote on all
candidates, and a classifier trained on those votes adds further spans: obfuscated addresses, local
phone numbers, national ids, credentials and names.

Training shuffles only votes and hashes, and inference runs within each row, so text is never
shuffled or written unredacted to a scratch table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickerlake.functions.binding import let, pushdown_barrier
from tickerlake.llm import spans
from tickerlake.llm.pii_labelers import (
    RECOGNIZERS,
    KINDS,
    LABELERS,
    PatternRecognizer,
    votes,
)
from tickerlake.llm.weak_supervision import WeakClassifier

REDACTION_MARKER = "[REDACTED]"
THRESHOLD = 0.5

_CONTEXT_CHARS = 40
_PRIOR_PROBABILITY = 0.3
_SPAN_SORT_FIELDS = ("start", "rank", "end", "kind", "is_base")
_FEATURE_NAMES = (*(f"is_{kind}" for kind in KINDS), "is_assigned", "is_long")


def train_span_classifier(documents: DataFrame) -> WeakClassifier:
    """Train on the candidate spans of all texts, deduplicated by match and context."""
    return _fit_classifier(_with_candidate_spans(documents))


def find_pii(
    documents: DataFrame,
    classifier: WeakClassifier | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start and then ``KINDS`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, the classifier's
    ``score`` and an ``is_base`` flag. Base spans of different kinds may overlap. Other spans are
    included if they score at least ``threshold`` and overlap no base span. If ``classifier`` is
    omitted, one is trained on the documents; if provided, the input may be a streaming DataFrame.

    Null or empty texts have no spans, and long texts are not truncated. Each row is processed
    independently, even if its id is null or duplicated. Empty input returns no rows.
    """
    annotated = _with_spans(documents.select("doc_id", "text"), classifier, threshold)
    return annotated.select("document.doc_id", "spans")


def redact_pii(
    documents: DataFrame,
    classifier: WeakClassifier | None = None,
    threshold: float = THRESHOLD,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Return all rows with each merged PII span replaced by ``marker``. Null texts stay null."""
    text = col("document.text")
    redacted = let(
        spans.merged(col("spans")), lambda merged: spans.replaced(text, merged, marker)
    )
    new_text = when(size("spans") > 0, redacted).otherwise(text)
    annotated = _with_spans(documents, classifier, threshold)
    return annotated.select(
        col("document").withField("text", new_text).alias("row")
    ).select("row.*")


def _with_spans(
    documents: DataFrame, classifier: WeakClassifier | None, threshold: float
) -> DataFrame:
    """Return each input row as a ``document`` struct alongside its detected ``spans``."""
    candidates = _with_candidate_spans(documents)
    classifier = classifier or _fit_classifier(candidates)

    def score_span(span: Column) -> Column:
        probability = classifier.probability(span["evidence"])
        return struct(
            *(span[name].alias(name) for name in _SPAN_SORT_FIELDS),
            probability.alias("score"),
        )

    def is_base(span: Column) -> Column:
        return span["is_base"]

    scored = transform("proposals", score_span)
    accepted = F.filter(
        scored, lambda span: is_base(span) | (span["score"] >= threshold)
    )
    resolved = spans.resolve_overlaps_by_priority(sort_array(accepted), is_base)
    output_spans = transform(resolved, lambda span: span.dropFields("rank"))
    return candidates.select("document", pushdown_barrier(output_spans).alias("spans"))


def _fit_classifier(candidates: DataFrame) -> WeakClassifier:
    examples = (
        candidates.select(inline("proposals"))
        .select("fingerprint", "evidence.*")
        .distinct()
    )
    return WeakClassifier.fit(examples, LABELERS, _FEATURE_NAMES, _PRIOR_PROBABILITY)


def _with_candidate_spans(documents: DataFrame) -> DataFrame:
    """Find each row's candidate spans. Recognizers with the same trigger share a prefilter scan."""
    text = col("text")

    def find_for_trigger(trigger: str) -> Column:
        span_arrays = (
            _find_candidate_spans(recognizer, text)
            for recognizer in RECOGNIZERS
            if recognizer.trigger == trigger
        )
        return when(text.rlike(trigger), concat(*span_arrays)).otherwise(array())

    candidates = concat(
        *map(
            find_for_trigger, sorted({recognizer.trigger for recognizer in RECOGNIZERS})
        )
    )
    return documents.select(
        struct("*").alias("document"), pushdown_barrier(candidates).alias("proposals")
    )


def _find_candidate_spans(recognizer: PatternRecognizer, text: Column) -> Column:
    """Return a recognizer's matches with their offsets and evidence.

    Spark's regex functions don't return the offsets of all matches, so they are derived from the
    gaps obtained by splitting on the pattern.
    """

    def build_match_struct(gaps: Column, match: Column, i: Column) -> Column:
        return struct(
            match.alias("match"),
            F.right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
            (length(gaps[i]) + length(match)).alias("advance"),
        )

    def add_context(matches: Column) -> Column:
        return let(
            when(size(matches) > 0, split(text, recognizer.pattern)),
            lambda gaps: transform(
                matches, lambda match, i: build_match_struct(gaps, match, i)
            ),
        )

    def build_spans(match_structs: Column) -> Column:
        ends = spans.prefix_scan(
            match_structs["advance"], lambda left, right: left + right
        )
        return zip_with(
            match_structs,
            ends,
            lambda match_struct, end: _build_span_struct(recognizer, match_struct, end),
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return let(let(matches, add_context), build_spans)


def _build_span_struct(
    recognizer: PatternRecognizer, match_struct: Column, end: Column
) -> Column:
    match = match_struct["match"]
    left_context = match_struct["before"]
    evidence = votes(recognizer, match, left_context) | {
        **{f"is_{kind}": lit(int(kind == recognizer.kind)) for kind in KINDS},
        "is_assigned": left_context.rlike(r"""[:=] ?["']?$""").cast("int"),
        "is_long": (length(match) > _CONTEXT_CHARS).cast("int"),
    }
    return struct(
        (end - length(match)).alias("start"),
        end.alias("end"),
        lit(recognizer.kind).alias("kind"),
        lit(KINDS.index(recognizer.kind)).alias("rank"),
        (recognizer.check(match) if recognizer.base else lit(False)).alias("is_base"),
        xxhash64(left_context, match).alias("fingerprint"),
        struct(*(value.alias(name) for name, value in evidence.items())).alias(
            "evidence"
        ),
    )
