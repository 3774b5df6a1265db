"""Pack tokenised documents into training sequences by concatenating them and splitting at a fixed length."""

import os
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hiremarts.llm import arrays
from hiremarts.llm.tables import texts_by_id, written
from hiremarts.llm.tasks import (
    Batches,
    Columns,
    slice_batches,
    map_batches,
    map_partitions,
)
from hiremarts.llm.tokenization import encoder_for

# Larger batches contain more repeated words, which only need to be encoded once.
_TOKENISE_BATCH_BYTES = 40 << 20
_PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    *,
    sequence_tokens: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and pack them into sequences. Only the last may be partial.

    Returns one row per document piece in a sequence: ``doc_id``, the piece's ``start`` in the document, its
    ``length``, its token ``ids`` as little-endian 32-bit integers and their ``ids_crc32``, the document's total
    ``doc_tokens``, the ``sequence_id`` and the ``offset`` within it. Use ``assemble_sequences`` to combine the pieces.

    The first pass tokenises and records each document's offset within its partition. A prefix sum over the
    per-partition token counts then converts these to global offsets. Neither text nor tokens are shuffled, so input
    order is preserved.

    Null or empty text produces only the end id, and long text spans multiple sequences. Rows with a null id are
    dropped, rows are deduplicated by id, other columns are ignored, and empty input returns no rows.
    """
    if sequence_tokens < 1:
        raise ValueError("sequence_tokens must be positive")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    stored_as = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    )
    tokenise = partial(_tokenise, definition, end_id, stored_as)
    schema = "doc_id long, part int, place long, doc_tokens long, ids binary"
    tokens = written(
        map_partitions(texts_by_id(docs, id_col, text_col), tokenise, schema)
    )

    totals = sorted(tokens.groupBy("part").agg(F.sum("doc_tokens")).collect())
    bases = dict(
        zip(
            (partition_id for partition_id, _ in totals),
            accumulate((total for _, total in totals), initial=0),
        )
    )
    return map_batches(
        tokens,
        partial(_split_into_pieces, bases, sequence_tokens, stored_as),
        _PIECE_SCHEMA,
        sized_by="ids",
    )


def assemble_sequences(
    pieces: DataFrame, *, sequence_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to full length, ``n_tokens`` and piece ``boundaries``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequence_bytes = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(
                sequence_bytes, 4 * sequence_tokens, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            "n_tokens",
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _tokenise(
    definition: str, end_id: int, stored_as: np.dtype, batches: Batches
) -> Iterator[Columns]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    partition_id = TaskContext.get().partitionId()
    total_tokens = 0
    for slices in _buffer_batches(slice_batches(batches)):
        for rows, (ids, offsets) in zip(
            slices, encoder_for(definition).encode([rows["text"] for rows in slices])
        ):
            ids = np.insert(ids, offsets[1:], end_id).astype(stored_as)
            offsets = offsets + np.arange(len(offsets))
            doc_starts = total_tokens + offsets[:-1]
            doc_lengths = np.diff(offsets)
            yield rows["doc_id"], np.full(
                len(doc_starts), partition_id
            ), doc_starts, doc_lengths, arrays.binary_array(ids, offsets)
            total_tokens += len(ids)


def _buffer_batches(batches: Batches) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= _TOKENISE_BATCH_BYTES:
            yield buffer
            buffer, buffer_bytes = [], 0
    if buffer:
        yield buffer


def _split_into_pieces(
    bases: dict[int, int], width: int, stored_as: np.dtype, batch: pa.RecordBatch
) -> Columns:
    doc_lengths = batch["doc_tokens"].to_numpy()
    doc_starts = batch["place"].to_numpy() + [
        bases[partition_id] for partition_id in batch["part"].to_pylist()
    ]
    piece_counts = (doc_starts + doc_lengths - 1) // width - doc_starts // width + 1
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    sequence_ids = arrays.concat_ranges(doc_starts // width, piece_counts)
    starts = np.maximum(sequence_ids * width, doc_starts[doc_idx])
    lengths = (
        np.minimum((sequence_ids + 1) * width, (doc_starts + doc_lengths)[doc_idx])
        - starts
    )

    ids = np.frombuffer(arrays.flat_bytes(batch["ids"])[0], stored_as).astype("<u4")
    pieces = arrays.binary_array(ids, arrays.lengths_to_offsets(lengths))
    checksums = [zlib.crc32(piece) for piece in pieces.to_pylist()]
    doc_ids = batch["doc_id"].take(doc_idx)
    return (
        doc_ids,
        starts - doc_starts[doc_idx],
        lengths,
        checksums,
        doc_lengths[doc_idx],
        sequence_ids,
        starts % width,
        pieces,
    )
