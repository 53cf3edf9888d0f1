"""Tests for sequence packing. Reassembled pieces must match the tokenizer's output IDs."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import to_records, get_sample_dir
from tests.llm.corpora import corpus, make_edge_case_rows, random_text, read_sample_rows
from tickerlake.llm import tokenizing
from tickerlake.llm.packing import Piece, TieredPacker, pack_documents
from tickerlake.llm.queries import (
    TOKENIZER_FILE,
    packed_sequences,
    build_training_sequences,
)

EDGE_CASE_FRAGMENTS = [
    *"aZé.,'s1!€ \t\n\x0b\x1c\x85\u00a0\u0301\u030cJΣİ漢",
    "'ll",
    "<|endoftext|>",
]


def tokenizer_path(filename=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_documents(rows, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (row[0], [*encoding.ids, 2])
        for row, encoding in zip(rows, encodings, strict=True)
    ]


def assert_round_trip(pieces, encoded_docs):
    actual = [
        (piece["doc_id"] or 0, piece["doc_tokens"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    ]
    expected = [
        (doc_id or 0, len(token_ids), position, token)
        for doc_id, token_ids in encoded_docs
        for position, token in enumerate(token_ids)
    ]
    assert sorted(actual) == sorted(expected)


def get_sequence_lengths(pieces):
    """Return each sequence's length and context size, asserting that its pieces are contiguous."""
    lengths, context_sizes = defaultdict(int), {}
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["length"] > 0 and piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
        context_sizes[piece["sequence_id"]] = piece["context_size"]
    assert all(
        lengths[sequence_id] <= size for sequence_id, size in context_sizes.items()
    )
    return [(lengths[sequence_id], size) for sequence_id, size in context_sizes.items()]


def test_round_trip_with_edge_case_rows(spark):
    rows = [
        (doc_id, random_text(doc_id, 7 * doc_id)) for doc_id in range(1, 120)
    ] + make_edge_case_rows()
    pieces = to_records(build_training_sequences(corpus(spark, rows)))
    assert_round_trip(pieces, encode_documents(rows))
    assert sum(length < size for length, size in get_sequence_lengths(pieces)) <= 3


def test_sequence_ids_are_stable_after_coalesce(spark):
    docs = corpus(spark, [(doc_id, random_text(doc_id, 40)) for doc_id in range(60)])
    pieces_df = build_training_sequences(docs)
    assert to_records(pieces_df.coalesce(1)) == to_records(pieces_df)


def test_round_trip_with_whitespace_preserving_tokenizer(spark):
    rows = [(1, "two  spaces\n\nand lines"), (2, random_text(2, 300)), (3, None)]
    tokenizer_file = "byte_bpe_50k.json"
    pieces_df = pack_documents(
        corpus(spark, rows), tokenizer_path(tokenizer_file), 2, context_sizes=(16, 64)
    )
    assert_round_trip(to_records(pieces_df), encode_documents(rows, tokenizer_file))


def test_empty_corpus(spark):
    assert build_training_sequences(corpus(spark, [])).count() == 0


def test_query_on_sample_corpus(spark):
    token_ids_by_doc = dict(encode_documents(read_sample_rows("sf0.01")))
    pieces = to_records(packed_sequences(spark, get_sample_dir("sf0.01")))
    for piece in pieces:
        expected_ids = token_ids_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    lengths, context_sizes = zip(*get_sequence_lengths(pieces), strict=True)
    assert (
        sum(lengths)
        == sum(map(len, token_ids_by_doc.values()))
        > 0.995 * sum(context_sizes)
    )
    assert set(context_sizes) == {1024, 2048, 4096}


def test_steps_have_uniform_context_size_and_balanced_cost():
    rng = random.Random(6)
    lengths = [int(rng.lognormvariate(6, 1)) + 1 for _ in range(4000)]
    documents = [Piece(i, n, 0, np.zeros(n, "<u4")) for i, n in enumerate(lengths)]
    packer = TieredPacker([1024, 4096], step_tokens=16384, first_id=0)
    batches = [
        packer.pack(documents[:2000]),
        packer.pack(documents[2000:]),
        packer.finish(),
    ]
    pieces = pa.Table.from_batches(batches).to_pandas()
    steps = pieces.groupby("step_id")
    assert (steps["context_size"].nunique() == 1).all()
    assert (steps["length"].sum() != 16384).sum() <= 3
    attention_costs = (
        (pieces["length"] ** 2)
        .groupby([pieces["step_id"], pieces["sequence_id"]])
        .sum()
    )
    costs_by_step = attention_costs.groupby("step_id")
    assert costs_by_step.mean().sum() > 0.97 * costs_by_step.max().sum()
    assert len(pieces) < 1.2 * len(documents)


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Tokenizer.from_file(tokenizer_path()).to_str()
    return tokenizing.WordEncoder(tokenizer_json), tokenizing.TextEncoder(
        tokenizer_json
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    per_word_ids, full_text_ids = (
        encoder.encode(pa.array(texts)).to_pylist() for encoder in encoders
    )
    assert per_word_ids == full_text_ids
