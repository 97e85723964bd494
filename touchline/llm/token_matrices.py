"""Binary training data: documents tokenised, packed without truncation and written as matrices of token ids.

The output is a Parquet table with one row per matrix:

- ``matrix_id``;
- ``input_ids``: a serialised ``.npy`` array of shape (sequences, sequence length), 16-bit if the vocabulary allows;
- ``position_ids``: a serialised ``.npy`` array of the same shape, with positions restarting at 0 in every segment;
- ``cu_seqlens``: the cumulative segment lengths of the flattened matrix, as expected by variable-length attention;
- ``segments``: ``doc_id``, ``piece`` and ``start`` of each segment; null for a sequence's trailing padding.

The output is committed by Spark's built-in writer, so task retries do not create duplicates.
"""

import io
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import lengths_to_offsets, concat_ranges
from touchline.llm.documents import normalise_text
from touchline.llm.packing import PIECE_SCHEMA, best_fit_decreasing, compute_checksums
from touchline.llm.tasks import Columns, map_partitions, iter_text_chunks
from touchline.llm.tokens import (
    TOKEN_CHUNK_BYTES,
    Vocabulary,
    split_into_segments,
    encode_documents,
    encoder_for,
)

MATRIX_SCHEMA = (
    "matrix_id bigint, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "segments array<struct<doc_id: bigint, piece: int, start: bigint>>"
)

# Rows are large, so row groups are kept small and their size is checked after every row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def _serialize_matrix(matrix: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, matrix)
    return buffer.getvalue()


def load_matrix(npy_bytes: bytes) -> np.ndarray:
    """Deserialise a matrix from an ``input_ids`` or ``position_ids`` value."""
    return np.load(io.BytesIO(npy_bytes))


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, pool_ids: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (document ids, lengths, token ids) for consecutive documents, in pools of about ``pool_ids`` tokens."""
    max_token_id = max(encoder_for(vocabulary.definition).size - 1, vocabulary.end_id)
    doc_ids, lengths, token_ids = [], [], []
    for docs in iter_text_chunks(batches, min(TOKEN_CHUNK_BYTES, pool_ids)):
        token_counts, encoded = encode_documents(docs["text"], vocabulary)
        doc_ids.append(pa.concat_arrays([docs["doc_id"]]))
        lengths.append(token_counts)
        token_ids.append(encoded.astype("<u2" if max_token_id < 1 << 16 else "<u4"))
        if sum(map(len, token_ids)) >= pool_ids:
            yield pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(
                token_ids
            )
            doc_ids, lengths, token_ids = [], [], []
    if token_ids:
        yield pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(
            token_ids
        )


def _pack_matrices(
    doc_ids: pa.Array,
    lengths: np.ndarray,
    token_ids: np.ndarray,
    height: int,
    width: int,
    pad_id: int,
) -> Iterator[Columns]:
    """Pack one token pool into matrices of at most ``height`` sequences."""
    pieces = split_into_segments(lengths, width)
    seq_indices, offsets = best_fit_decreasing(pieces.length, width)
    src_offsets = lengths_to_offsets(pieces.length)
    dst_offsets = seq_indices * width + offsets
    field_names = ["doc_id", "piece", "start"]
    metadata = pa.StructArray.from_arrays(
        [doc_ids.take(pieces.row), pieces.number.astype(np.int32), pieces.start],
        field_names,
    )
    order = np.argsort(dst_offsets)
    for piece_indices in np.split(
        order, np.flatnonzero(np.diff(seq_indices[order] // height)) + 1
    ):
        starts = dst_offsets[piece_indices] % (height * width)
        sizes = pieces.length[piece_indices]
        input_ids = np.full((starts[-1] // width + 1) * width, pad_id, token_ids.dtype)
        for start, size, src_offset in zip(
            starts.tolist(), sizes.tolist(), src_offsets[piece_indices].tolist()
        ):
            input_ids[start : start + size] = token_ids[src_offset : src_offset + size]
        cu_seqlens = np.unique(
            np.concatenate([starts, starts + sizes, [len(input_ids)]])
        )
        position_ids = concat_ranges(0, np.diff(cu_seqlens)).astype(
            "<u2" if width <= 1 << 16 else "<u4"
        )
        segment_to_piece = np.full(len(cu_seqlens) - 1, -1)
        segment_to_piece[np.searchsorted(cu_seqlens, starts)] = piece_indices
        segments = pa.ListArray.from_arrays(
            [0, len(segment_to_piece)],
            metadata.take(pa.array(segment_to_piece, mask=segment_to_piece < 0)),
        )
        yield [
            [_serialize_matrix(input_ids.reshape(-1, width))],
            [_serialize_matrix(position_ids.reshape(-1, width))],
            [cu_seqlens],
            segments,
        ]


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    height: int,
    width: int,
    pool_ids: int,
) -> Iterator[Columns]:
    pools = _iter_token_pools(batches, vocabulary, pool_ids)
    matrices = (
        matrix
        for pool in pools
        for matrix in _pack_matrices(*pool, height, width, vocabulary.end_id)
    )
    for matrix_id, matrix in enumerate(matrices, TaskContext.get().partitionId() << 32):
        yield [[matrix_id], *matrix]


def write_token_matrices(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    matrix_sequences: int = 32,
    pool_ids: int = 8 << 20,
) -> DataFrame:
    """Write all documents as packed matrices to the new directory ``path``, and return the stored table.

    Each task packs its own partition with best-fit decreasing, in pools of about ``pool_ids`` tokens, so there is no
    shuffle or key skew. A document longer than a sequence is split into segments without dropping any tokens.
    Sequences are padded with the end-of-document token.

    A null or empty text produces only the end-of-document token. Every row is written, including those with a null
    or duplicate ``doc_id``; segments of equal length are placed in input order. Other columns are ignored, and
    empty input produces an empty table.
    """
    if min(sequence_length, matrix_sequences) < 1:
        raise ValueError("A matrix needs at least one row and one column")
    texts = docs.select(F.col("doc_id").cast("bigint"), normalise_text().alias("text"))
    pack_fn = partial(
        _pack_partition,
        vocabulary=vocabulary,
        height=matrix_sequences,
        width=sequence_length,
        pool_ids=pool_ids,
    )
    map_partitions(texts, pack_fn, MATRIX_SCHEMA).write.options(
        **_WRITE_OPTIONS
    ).parquet(path)
    return docs.sparkSession.read.schema(MATRIX_SCHEMA).parquet(path)


def _list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        segment_info = []
        for npy_bytes, cu_seqlens in zip(batch["input_ids"], batch["cu_seqlens"]):
            input_ids = load_matrix(npy_bytes.as_py())
            cu_seqlens = cu_seqlens.values.to_numpy()
            segment_info.append(
                [
                    np.diff(cu_seqlens),
                    compute_checksums(input_ids.ravel(), cu_seqlens),
                    *np.divmod(cu_seqlens[:-1], input_ids.shape[1]),
                ]
            )
        length, checksum, row, column = map(
            pa.array, np.concatenate(segment_info, axis=1)
        )
        segments = batch["segments"].flatten()
        matrix_id = batch["matrix_id"].take(batch["segments"].value_parent_indices())
        columns = [*segments.flatten(), length, checksum, matrix_id, row, column]
        yield [values.filter(segments.is_valid()) for values in columns]


def list_segments(matrices: DataFrame) -> DataFrame:
    """Return the location of each document segment in the stored matrices, with a checksum of its stored tokens."""
    schema = f"{PIECE_SCHEMA}, matrix_id bigint, matrix_row int, matrix_column int"
    return map_partitions(matrices.drop("position_ids"), _list_segments, schema)
