"""Detect and remove benchmark contamination using an FM-index over each shard of the training texts.

A shard is one Arrow batch within a task. Its words are indexed locally, every benchmark window is looked up in the
index, and the matches are merged into spans. Training text is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from feedlake.llm.arrays import (
    count_list_values,
    reduce_lists,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from feedlake.llm.batches import (
    add_batch_columns,
    to_binary_array,
    get_binary_buffers,
    to_list_array,
)
from feedlake.llm.columns import text_or_empty
from feedlake.llm.fm_index import FMIndex
from feedlake.llm.words import TokenizedTexts, split_words
from feedlake.operators.frames import unused_column_name
from feedlake.sinks.scratch import stage

WINDOW_WORDS = 10

# Approximate bytes of benchmark text sent to the tasks per pass. Larger benchmarks need multiple passes.
BLOCK_BYTES = 4 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Separator symbol between texts. The index reserves 0, and symbols above the separator represent words.
_TEXT_END = 1

_FINDINGS_SCHEMA = (
    "struct<n_words long, n_hit long, item_ids array<string>, clean_text string, closes_up boolean,"
    " spans array<struct<first_word long, n_words long, first_byte long, n_bytes long>>>"
)


@dataclass(frozen=True)
class _Windows:
    """Deduplicated benchmark windows, encoded as ``vocabulary`` indices, and the items containing each window."""

    vocabulary: pa.Array
    phrases: np.ndarray
    lengths: np.ndarray
    item_ids: pa.Array
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window_words: int) -> "_Windows":
        words = _words(block["text"].combine_chunks())
        widths = np.minimum(words.lengths, window_words)
        window_counts = np.where(widths > 0, words.lengths - widths + 1, 0)
        items = get_parent_indices(window_counts)
        all_windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(words.codes, (0, window_words)), window_words
        )
        phrases = all_windows[concat_ranges(words.offsets[:-1], window_counts)]
        phrases[np.arange(window_words) >= widths[items, None]] = -1
        order = np.lexsort(phrases.T)
        run_offsets = find_run_offsets(*phrases[order].T)
        unique_idx = order[run_offsets[:-1]]
        item_ids = block["item_id"].combine_chunks()
        return cls(
            words.vocabulary,
            phrases[unique_idx],
            widths[items[unique_idx]],
            item_ids,
            items[order],
            run_offsets,
        )


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its matches against ``benchmark_df``, which has ``item_id`` and ``text`` columns.

    Whole texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Null and empty texts
    have no words. The following columns are added, replacing any of the same name:

    - ``n_words``, ``n_hit`` (the number of words covered by a window match) and ``contaminated``;
    - ``item_ids``: the ids of the matching items, as sorted, deduplicated strings. Null ids are omitted, but their
      matches still count;
    - ``spans``: the runs of matched words, as zero-based word and UTF-8 byte ranges;
    - ``clean_text``: the text with those spans removed.
    """
    findings_col = unused_column_name(documents_df, "found")
    df = _search_blocks(
        documents_df,
        text_or_empty(),
        findings_col,
        _split_benchmark(benchmark_df, block_bytes),
        window_words,
    )
    is_contaminated = col(findings_col)["n_hit"] > 0
    clean_text = when(is_contaminated, col(findings_col)["clean_text"]).otherwise(
        col("text")
    )
    columns = {
        name: col(findings_col)[name]
        for name in ("n_words", "n_hit", "item_ids", "spans")
    }
    return df.withColumns(
        columns | {"contaminated": is_contaminated, "clean_text": clean_text}
    ).drop(findings_col)


def remove_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from ``text``, leaving everything else unchanged.

    A contaminated document is dropped if no words remain, or if joining the remaining text creates a new window match.
    """
    findings_col = unused_column_name(documents_df, "found")
    residual_col = unused_column_name(documents_df, "left")
    blocks = _split_benchmark(benchmark_df, block_bytes)
    df = _search_blocks(
        documents_df, text_or_empty(), findings_col, blocks, window_words
    )
    has_new_match = col(findings_col)["closes_up"]
    if len(blocks) > 1:
        df = _search_blocks(
            stage(df),
            col(findings_col)["clean_text"],
            residual_col,
            blocks[:-1],
            window_words,
        )
        has_new_match |= col(residual_col)["n_hit"] > 0
    is_clean = col(findings_col)["n_hit"] == 0
    is_decontaminated = (
        col(findings_col)["n_hit"] < col(findings_col)["n_words"]
    ) & ~has_new_match
    text = when(is_clean, col("text")).otherwise(col(findings_col)["clean_text"])
    return (
        df.filter(is_clean | is_decontaminated)
        .withColumn("text", text)
        .drop(findings_col, residual_col)
    )


def _split_benchmark(benchmark_df: DataFrame, block_bytes: int) -> list[DataFrame]:
    items_df = benchmark_df.select(
        col("item_id").cast("string"), text_or_empty()
    ).distinct()
    n_blocks = (
        1
        + (items_df.agg(F.sum(octet_length("text") + 16)).first()[0] or 0)
        // block_bytes
    )
    return [
        items_df.filter(pmod(xxhash64("item_id", "text"), lit(n_blocks)) == i)
        for i in range(n_blocks)
    ]


def _search_blocks(
    df: DataFrame,
    text: Column,
    output_col: str,
    blocks: list[DataFrame],
    window_words: int,
) -> DataFrame:
    """Search ``text`` against each benchmark block and add the findings as the struct column ``output_col``.

    ``clean_text`` is empty if nothing matched. ``closes_up`` is true if it contains a window from the last block.
    """
    df = df.withColumn(output_col, lit(None).cast(_FINDINGS_SCHEMA))
    for i, block_df in enumerate(blocks):
        df = _search_block(
            stage(df) if i else df,
            text,
            output_col,
            _Windows.of(block_df.toArrow(), window_words),
        )
    return df


def _search_block(
    df: DataFrame, text: Column, output_col: str, windows: _Windows
) -> DataFrame:
    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            {
                temp_col: _compute_findings(
                    batch["text"], batch["earlier_spans"], windows
                )
            }
            for batch in batches
        )

    temp_col = unused_column_name(df, "new")
    prev_findings = col(output_col)
    prev_spans, prev_ids = (
        coalesce(prev_findings[name], array()) for name in ("spans", "item_ids")
    )
    df = add_batch_columns(
        df,
        search_shards,
        f"{temp_col} {_FINDINGS_SCHEMA}",
        text=text,
        earlier_spans=prev_spans,
    )
    item_ids = sort_array(
        array_compact(array_union(prev_ids, col(temp_col)["item_ids"]))
    )
    return df.withColumn(
        output_col, col(temp_col).withField("item_ids", item_ids)
    ).drop(temp_col)


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), _SEPARATORS)


def _compute_findings(
    texts: pa.Array, prev_spans: pa.ListArray, windows: _Windows
) -> pa.StructArray:
    words = _words(texts)
    window_ids, match_starts = _find_window_matches(words, windows)
    flat_prev_spans = prev_spans.flatten()
    prev_starts = np.repeat(
        words.offsets[:-1], prev_spans.value_lengths()
    ) + flat_prev_spans.field("first_word")
    is_hit = _build_coverage_mask(
        np.concatenate([match_starts, prev_starts]),
        np.concatenate([windows.lengths[window_ids], flat_prev_spans.field("n_words")]),
        len(words.codes),
    )
    spans, clean_text = _remove_matched_spans(texts, words, is_hit)
    clean_words = _words(clean_text)
    columns = {
        "n_words": words.lengths,
        "n_hit": reduce_lists(is_hit, words.offsets),
        "item_ids": _get_matched_item_ids(
            window_ids, np.searchsorted(match_starts, words.offsets), windows
        ),
        "clean_text": clean_text,
        "closes_up": np.diff(
            np.searchsorted(
                _find_window_matches(clean_words, windows)[1], clean_words.offsets
            )
        )
        > 0,
        "spans": spans,
    }
    return pa.record_batch(columns).to_struct_array()


def _find_window_matches(
    words: TokenizedTexts, windows: _Windows
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window id and starting word offset of each match in a shard, ordered by position."""
    index = FMIndex(
        np.insert(words.codes + _TEXT_END + 1, words.offsets[1:], _TEXT_END)
    )
    shard_symbols = (
        pc.add(pc.index_in(windows.vocabulary, words.vocabulary), _TEXT_END + 1)
        .fill_null(0)
        .to_numpy()
    )
    window_ids, starts = index.occurrences(
        shard_symbols[windows.phrases], windows.lengths
    )
    order = np.argsort(starts)
    text_ends = words.offsets[1:] + np.arange(len(words.offsets) - 1)
    return window_ids[order], starts[order] - np.searchsorted(text_ends, starts[order])


def _build_coverage_mask(
    starts: np.ndarray, lengths: np.ndarray, size: int
) -> np.ndarray:
    """Return a boolean mask of the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + lengths, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _get_matched_item_ids(
    window_ids: np.ndarray, offsets: np.ndarray, windows: _Windows
) -> pa.Array:
    """Return, for each text, the ids of the benchmark items that contain any of its matched windows."""
    unique_windows, _, offsets = count_list_values(
        window_ids, offsets, len(windows.lengths)
    )
    n_items = (
        windows.item_offsets[unique_windows + 1] - windows.item_offsets[unique_windows]
    )
    items = windows.items[concat_ranges(windows.item_offsets[unique_windows], n_items)]
    items, _, offsets = count_list_values(
        items, lengths_to_offsets(n_items)[offsets], len(windows.item_ids)
    )
    return to_list_array(windows.item_ids.take(items), np.diff(offsets))


def _remove_matched_spans(
    texts: pa.Array, words: TokenizedTexts, is_hit: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return each text's matched spans and the text with them removed (empty if nothing matched)."""
    data, byte_offsets = get_binary_buffers(texts)
    hits = np.flatnonzero(is_hit)
    hit_text_idx = np.searchsorted(words.offsets, hits, "right") - 1
    run_offsets = find_run_offsets(hit_text_idx, hits - np.arange(len(hits)))
    first_word = hits[run_offsets[:-1]]
    last_word = hits[run_offsets[1:] - 1]
    text_idx = hit_text_idx[run_offsets[:-1]]
    n_spans = np.bincount(text_idx, minlength=len(texts))
    n_bytes = words.ends[last_word] - words.starts[first_word]
    fields = [
        first_word - words.offsets[text_idx],
        np.diff(run_offsets),
        words.starts[first_word] - byte_offsets[text_idx],
        n_bytes,
    ]
    spans = pa.StructArray.from_arrays(
        fields, ["first_word", "n_words", "first_byte", "n_bytes"]
    )

    keep_mask = np.repeat(n_spans > 0, np.diff(byte_offsets))
    keep_mask[concat_ranges(words.starts[first_word], n_bytes)] = False
    clean_lengths = np.where(
        n_spans > 0,
        np.diff(byte_offsets) - reduce_lists(n_bytes, lengths_to_offsets(n_spans)),
        0,
    )
    return to_list_array(spans, n_spans), to_binary_array(
        data[keep_mask], lengths_to_offsets(clean_lengths)
    ).cast(pa.string())
