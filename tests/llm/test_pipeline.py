"""Each pipeline stage processes the full output of the previous stage and leaves clean documents unchanged."""

from collections import Counter

import corpus_pipeline
from feedlake.llm.tables import read_corpus_table
from feedlake.sinks.scratch import stage
from tests.llm.corpus import documents
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_near_duplicates import brute_force_groups
from tests.support.compare import collect_dicts, tuples
from tests.support.inputs import read_table_rows


def _doc_ids(rows) -> set:
    return {row["doc_id"] for row in rows}


def test_each_stage_produces_expected_output_for_its_input(spark, corpus_dir):
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    input_dtypes = docs_df.dtypes
    outputs = [collect_dicts(docs_df)]
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(transform(spark, docs_df, corpus_dir))
        outputs.append(collect_dicts(docs_df))
    raw, lang_filtered, high_quality, deduplicated, decontaminated, pieces = outputs
    labels = read_table_rows(corpus_dir, "labels")
    bad_ids, good_ids = (
        _doc_ids(row for row in labels if row["quality"] == label) & _doc_ids(raw)
        for label in (0, 1)
    )

    assert all(
        any(map(str.isalpha, row["text"])) and row["lang"] for row in lang_filtered
    )
    assert not any(
        row["text"].startswith("\u4e2d") for row in lang_filtered
    ) and good_ids <= _doc_ids(lang_filtered)

    assert len(good_ids - _doc_ids(high_quality)) <= 0.02 * len(good_ids) and len(
        bad_ids & _doc_ids(high_quality)
    ) <= 0.05 * len(bad_ids)

    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        _doc_ids(row for row in brute_force_groups(high_quality) if row["kept"])
    )

    benchmark = read_table_rows(corpus_dir, "benchmark")
    contaminated_ids = _doc_ids(
        row
        for row in brute_force_contamination(deduplicated, benchmark)
        if row["contaminated"]
    )
    original_by_id = {row["doc_id"]: row for row in deduplicated}
    assert bool(contaminated_ids) == bool(raw)
    assert (
        _doc_ids(deduplicated)
        - _doc_ids(
            row for row in decontaminated if row == original_by_id[row["doc_id"]]
        )
        == contaminated_ids
    )
    assert not any(
        row["contaminated"]
        for row in brute_force_contamination(decontaminated, benchmark)
    )
    assert all(
        row["n_chars"] == len(row["text"])
        for row in decontaminated
        if row["doc_id"] in contaminated_ids
    )

    assert _doc_ids(pieces) == _doc_ids(decontaminated)


def test_end_to_end_run_produces_full_sequences(spark, odd_corpus_dir):
    lengths = tuples(
        corpus_pipeline.run(spark, odd_corpus_dir).groupBy("sequence_id").sum("length")
    )
    assert len(lengths) > 5 and lengths[:-1] == [
        (sequence_id, 2048) for sequence_id in range(len(lengths) - 1)
    ]


def test_classifiers_keep_all_documents_without_labels(spark, empty_corpus_dir):
    docs_df = documents(spark, ["some words", None])
    for _, transform in corpus_pipeline.STAGES[:2]:
        assert tuples(transform(spark, docs_df, empty_corpus_dir)) == tuples(docs_df)
