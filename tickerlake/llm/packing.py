"""Pack tokenized documents into training sequences of multiple context sizes.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Each document is assigned to the
smallest context size that fits it, and leftover space in long sequences is filled from the shorter
tiers. Sequences with similar attention cost form one training step to balance load across devices.
"""

import os
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from tickerlake.llm.corpus import select_keyed_texts
from tickerlake.llm.texts import iter_text_chunks
from tickerlake.llm.tokenizing import TextEncoder, WordEncoder

CONTEXT_SIZES = (1024, 2048, 4096)

_POOL_BYTES = 2 << 20
_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")),
        *(
            (name, pa.int64())
            for name in ("sequence_id", "offset", "context_size", "step_id")
        ),
        ("ids", pa.binary()),
    ]
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    context_sizes: Sequence[int] = CONTEXT_SIZES,
    step_tokens: int = 32768,
    word_level: bool = False,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece.

    Each document is encoded as its token ids plus ``eos_token_id``, ``doc_tokens`` in total. A
    piece covers ``length`` tokens from ``start``, stored in ``ids`` as little-endian uint32, and
    is placed at ``offset`` in sequence ``sequence_id``. Every sequence fills its ``context_size``
    exactly, except one per input partition, which needs padding to the largest size. Sequences
    with the same ``step_id`` share a context size and total ``step_tokens`` tokens; a partition's
    last step of each size may be partial.

    Partitions are packed independently, a few megabytes at a time, without a shuffle.
    ``word_level`` speeds up tokenizers that meet the requirements of ``WordEncoder``.

    A null or empty text is encoded as just ``eos_token_id``. All rows are packed, including
    duplicates and rows with a null id. Empty input returns no rows.
    """
    sizes = sorted(set(context_sizes))
    if not sizes or sizes[0] < 1:
        raise ValueError("Context sizes must be positive.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        cache = broadcast_state.value
        if "encoder" not in cache:
            cache["encoder"] = (WordEncoder if word_level else TextEncoder)(
                cache["definition"]
            )
        chunks = iter_text_chunks(batches, _POOL_BYTES)
        for partition_id, partition_chunks in groupby(
            chunks, lambda chunk: chunk["partition"][0].as_py()
        ):
            packer = TieredPacker(sizes, step_tokens, first_id=partition_id << 32)
            for chunk in partition_chunks:
                token_ids = cache["encoder"].encode(chunk["text"])
                yield packer.pack(
                    _iter_document_pieces(chunk["doc_id"], token_ids, eos_token_id)
                )
            yield packer.finish()

    # The task's partition id is not enough: after a coalesce, one task packs several partitions.
    texts = (
        select_keyed_texts(documents)
        .drop("key")
        .withColumn("partition", spark_partition_id())
    )
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


@dataclass(frozen=True)
class Piece:
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        return (
            Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length]),
            Piece(self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]),
        )


class TieredPacker:
    """Streaming document packer that buffers only incomplete sequences and steps."""

    def __init__(self, sizes: Sequence[int], step_tokens: int, first_id: int):
        self._sizes = sizes
        self._step_tokens = step_tokens
        self._sequence_ids = count(first_id)
        self._step_ids = count(first_id)
        self._pool: list[Piece] = []
        self._waiting: dict[int, list[list[Piece]]] = {size: [] for size in sizes}

    def pack(self, documents: Iterable[Piece]) -> pa.RecordBatch:
        """Add documents and return the pieces of all completed steps."""
        max_size = self._sizes[-1]
        for piece in documents:
            while len(piece) > max_size:
                head, piece = piece.cut(max_size)
                self._waiting[max_size].append([head])
            self._pool.append(piece)
        self._pool.sort(key=len)
        self._pack_tiers()
        return self._release(short_steps=False)

    def finish(self) -> pa.RecordBatch:
        """Flush and return all buffered pieces."""
        if self._pool:
            self._waiting[self._sizes[-1]].append(self._pool)
            self._pool = []
        return self._release(short_steps=True)

    def _pack_tiers(self) -> None:
        """Fill sequences from the largest tier down, while any piece exceeds the next tier."""
        available_tokens = sum(map(len, self._pool))
        for size, next_size in pairwise([*reversed(self._sizes), 0]):
            while self._pool and len(self._pool[-1]) > next_size:
                if available_tokens < size:
                    return
                self._waiting[size].append(self._fill_window(size))
                available_tokens -= size

    def _fill_window(self, capacity: int) -> list[Piece]:
        """Greedily add the longest piece that fits; if none fits, split the shortest to fill up."""
        sequence = []
        while capacity:
            num_fitting = bisect_right(self._pool, capacity, key=len)
            piece = self._pool.pop(max(num_fitting - 1, 0))
            if not num_fitting:
                piece, remainder = piece.cut(capacity)
                insort(self._pool, remainder, key=len)
            sequence.append(piece)
            capacity -= len(piece)
        return sequence

    def _release(self, short_steps: bool) -> pa.RecordBatch:
        rows = []
        for size, sequences in self._waiting.items():
            sequences_per_step = max(1, self._step_tokens // size)
            sequences.sort(key=_attention_cost)
            while len(sequences) >= (1 if short_steps else sequences_per_step):
                rows.extend(self._step_rows(sequences[-sequences_per_step:], size))
                del sequences[-sequences_per_step:]
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_PIECE_SCHEMA))
        )

    def _step_rows(self, sequences: list[list[Piece]], size: int) -> Iterator[tuple]:
        step_id = next(self._step_ids)
        for pieces in sequences:
            sequence_id, offset = next(self._sequence_ids), 0
            for piece in pieces:
                doc_fields = (piece.doc_id, piece.start, len(piece), piece.doc_tokens)
                yield (
                    *doc_fields,
                    sequence_id,
                    offset,
                    size,
                    step_id,
                    piece.ids.tobytes(),
                )
                offset += len(piece)


def _attention_cost(pieces: list[Piece]) -> int:
    return sum(len(piece) ** 2 for piece in pieces)


def _iter_document_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, eos_token_id: int
) -> Iterator[Piece]:
    offsets = token_ids.offsets.to_numpy()
    ids_with_eos = np.insert(
        token_ids.values.to_numpy(), offsets[1:], eos_token_id
    ).astype("<u4", copy=False)
    offsets_with_eos = (offsets + np.arange(len(offsets))).tolist()
    for doc_id, (start, end) in zip(
        doc_ids.to_pylist(), pairwise(offsets_with_eos), strict=True
    ):
        yield Piece(doc_id, end - start, 0, ids_with_eos[start:end])
