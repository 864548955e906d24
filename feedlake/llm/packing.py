"""Pack documents into training sequences so that similar documents share a sequence.

Each document's hashed bag of tokens is projected to a few dimensions, and the documents are range-sorted by their
position on a Hilbert curve through that space. They are then concatenated and split into fixed-length sequences.
"""

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from feedlake.llm.arrays import (
    count_list_values,
    reduce_lists,
    splitmix64,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)
from feedlake.llm.batches import to_binary_array, get_binary_buffers, map_batches
from feedlake.llm.columns import text_or_empty
from feedlake.llm.hilbert import compute_hilbert_keys
from feedlake.llm.tokenizing import Encoding
from feedlake.sinks.scratch import stage


def pack_documents(
    documents: DataFrame,
    encoding: Encoding,
    sequence_length: int = 2048,
    dimensions: int = 6,
) -> DataFrame:
    """Pack documents into sequences and return one row per document chunk. Every sequence but the last is full.

    Each chunk has its ``doc_id``, ``doc_tokens`` and ``curve_key``; its ``start`` in the document and its ``length``;
    its ``sequence_id`` (zero-based, in curve order) and ``offset`` in that sequence; and its ``ids`` as little-endian
    unsigned 32-bit integers. A null or empty ``text`` yields only the end token, and a long one spans as many sequences
    as needed. Ties on the curve are broken by ``doc_id``, nulls first. Rows are not deduplicated. Other columns are not
    read, and the result does not depend on how the input is partitioned.
    """
    doc_id_field = f"doc_id {documents.select('doc_id').dtypes[0][1]}"

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        doc_ids = deque()

        def iter_texts() -> Iterator[pa.Array]:
            for batch in batches:
                doc_ids.append(batch["doc_id"])
                yield batch["text"]

        for token_ids, offsets in encoding.encode(iter_texts()):
            metadata = {
                "doc_tokens": np.diff(offsets),
                "curve_key": compute_curve_keys(token_ids, offsets, dimensions),
            }
            yield metadata | {
                "doc_id": doc_ids.popleft(),
                "ids": to_binary_array(token_ids, offsets),
            }

    def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (_pieces(batch, encoding.id_type, sequence_length) for batch in batches)

    document_schema = f"{doc_id_field}, doc_tokens long, curve_key long"
    tokenized = map_batches(
        documents.select("doc_id", text_or_empty()),
        tokenize,
        f"{document_schema}, ids binary",
    )
    tokenized = stage(
        tokenized.withColumns(
            {"digest": xxhash64("ids"), "row": monotonically_increasing_id()}
        )
    )
    with_positions = tokenized.drop("digest").join(
        _compute_token_positions(tokenized.drop("ids")), "row"
    )
    return map_batches(
        with_positions,
        split_into_chunks,
        f"{document_schema}, start long, length long, sequence_id long, offset long, ids binary",
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids``, ``n_tokens`` and the spans of its ``documents``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    ).alias("pieces")
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded_ids = rpad(
        token_ids, 4 * sequence_length, lit(pad_id.to_bytes(4, "little"))
    ).alias("ids")
    document_spans = transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
        "documents"
    )
    return sequences.select("sequence_id", padded_ids, "n_tokens", document_spans)


def compute_curve_keys(
    token_ids: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the Hilbert key of each token id list. Each key depends only on its own list, so no fitting is needed."""
    tokens, counts, bag_offsets = count_list_values(token_ids, offsets, 1 << 32)
    weights = np.sqrt(counts / np.repeat(np.diff(offsets), np.diff(bag_offsets)))
    sign_bits = splitmix64(tokens)
    # Random sign projections of unit vectors are roughly standard normal. The tanh makes them roughly uniform.
    projections = [
        reduce_lists(np.where(sign_bits >> axis & 1, weights, -weights), bag_offsets)
        for axis in range(dimensions)
    ]
    bits_per_axis = min(63 // dimensions, 31)
    cells = (
        (1 + np.tanh(0.8 * np.column_stack(projections)))
        / 2
        * ((1 << bits_per_axis) - 1)
    )
    return compute_hilbert_keys(cells.astype(np.int64), bits_per_axis)


def _compute_token_positions(metadata: DataFrame) -> DataFrame:
    """Return the global ``position`` of each ``row``'s first token, using a prefix sum over range partitions."""
    sort_keys = ["curve_key", "doc_id", "digest", "row"]
    # Range boundaries are sampled, so materialize the result to ensure both sums see the same partitions.
    partitioned = stage(
        metadata.repartitionByRange(*sort_keys).withColumn(
            "range", spark_partition_id()
        )
    )
    totals = (
        partitioned.groupBy("range")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .toArrow()
        .sort_by("range")
    )
    partition_offsets = pa.table(
        {
            "range": totals["range"],
            "before": lengths_to_offsets(totals["tokens"].to_numpy())[:-1],
        }
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = (
        col("before") + F.sum("doc_tokens").over(cumulative_window) - col("doc_tokens")
    )
    with_offsets = partitioned.join(
        broadcast(metadata.sparkSession.createDataFrame(partition_offsets)), "range"
    )
    return with_offsets.select("row", position.alias("position"))


def _pieces(documents: pa.RecordBatch, id_type: str, sequence_length: int) -> dict:
    doc_starts = documents["position"].to_numpy()
    doc_ends = doc_starts + documents["doc_tokens"].to_numpy()
    n_chunks = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    doc_indices = get_parent_indices(n_chunks)
    sequence_ids = concat_ranges(doc_starts // sequence_length, n_chunks)
    chunk_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
        - chunk_starts
    )
    token_ids = get_binary_buffers(documents["ids"])[0].view(id_type).astype("<u4")
    return {
        name: documents[name].take(doc_indices)
        for name in ("doc_id", "doc_tokens", "curve_key")
    } | {
        "start": chunk_starts - doc_starts[doc_indices],
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": chunk_starts % sequence_length,
        "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
    }
