"""Test that each pipeline stage removes the documents it targets and preserves the rest."""

from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from tallymill.storage.scratch import materialize
from tests.executions import shuffled_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, with_clashing_columns
from tests.tables import make_df, collect_sorted_rows

COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def write_corpus(spark, data_dir, rows, labels):
    rows_with_metadata = [
        (doc_id, text, *(("en", "web", len(text)) if text else [None] * 3))
        for doc_id, text in rows
    ]
    docs_df = make_df(spark, rows_with_metadata, **COLUMNS)
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, labels, doc_id="bigint", quality="int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return docs_df


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
    # Synthetic data: low-quality text, duplicates differing in whitespace or case, and a shared passage.
    low_quality = {
        doc_id: generate_text(doc_id).replace(" ", " | ") for doc_id in range(100, 130)
    }
    duplicates = {200: clean[0], 201: clean[1] + "\n"}
    near_duplicates = {300: clean[2].replace("the", "THE", 1)}
    passage = generate_text(9005, 90)
    with_passage = {
        400: f"{generate_text(400)}<{passage}",
        401: f"{passage}>{generate_text(401)}",
        402: passage,
    }
    texts = clean | low_quality | duplicates | near_duplicates | with_passage
    docs_df = write_corpus(
        spark,
        tmp_path,
        texts.items(),
        [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality],
    )

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [low_quality, {200, 1}, near_duplicates, {402}]
    ):
        docs_df = materialize(stage(spark, docs_df, tmp_path))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert docs_df.dtypes == list(COLUMNS.items()) and collect_sorted_rows(
            docs_df, "doc_id"
        ) == sorted(zip(texts))
    expected = {
        doc_id: text.replace(passage, "") for doc_id, text in sorted(texts.items())
    }
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]

    packed_df = corpus_pipeline.run(spark, tmp_path)
    assert collect_sorted_rows(packed_df, "doc_id", "n_tokens") == [
        (doc_id, len(text.split())) for doc_id, text in expected.items()
    ]


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(
    spark, tmp_path
):
    # Synthetic data: shared passages of 51 short words, 50 short words, and a single 400-byte word.
    over_limit = " ".join(f"a{i}" for i in range(51))
    at_limit = " ".join(f"b{i}" for i in range(50))
    long_word = "xy" * 200
    passages = [
        over_limit,
        over_limit.replace(" ", "\n"),
        at_limit,
        at_limit,
        long_word,
        long_word,
    ]
    rows = [
        (doc_id, f"{doc_id} {text} {doc_id}") for doc_id, text in enumerate(passages)
    ]
    docs_df = write_corpus(spark, tmp_path, [*rows, (6, f"\t{over_limit}\n")], [])
    expected = ["0  0", "1  1", f"2 {at_limit} 2", f"3 {at_limit} 3", "44", "55"]
    result_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, tmp_path)
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected)
    ]


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    [
        ("quality_classifier", 9),
        ("exact_dedup", 9),
        ("simhash_near_dedup", 9),
        ("suffix_array_dedup", 11),
        ("best_fit_packing", 61),
    ],
)
def test_stage_handles_edge_case_rows_and_extra_columns(
    spark, tmp_path, stage, rows_left
):
    docs_df = with_clashing_columns(
        write_corpus(spark, tmp_path, EDGE_CASE_ROWS, [(None, 1), (4, None)])
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, tmp_path)
    assert len(result_df.collect()) == rows_left
    assert stage == "best_fit_packing" or result_df.dtypes == list(COLUMNS.items())


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies]
)
def test_unique_texts_are_not_shuffled_or_retained_in_scratch_tables(
    large_spark, tmp_path, stage
):
    rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(300)]
    write_corpus(large_spark, tmp_path, [*rows, rows[0], (300, rows[1][1])], [])
    docs_df = large_spark.read.parquet(str(tmp_path / "documents.parquet"))
    deduplicated_df = stage(large_spark, docs_df, tmp_path)
    with shuffled_rows(large_spark) as shuffles:
        assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == rows
    assert sum(map(sum, shuffles)) < 30

    def get_total_bytes(files):
        return sum(Path(file.removeprefix("file:")).stat().st_size for file in files)

    assert (
        get_total_bytes(set(deduplicated_df.inputFiles()) - set(docs_df.inputFiles()))
        < get_total_bytes(docs_df.inputFiles()) / 20
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, tmp_path).isEmpty()
