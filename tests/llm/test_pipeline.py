"""Test each stage of the corpus pipeline on the output of the previous stage."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from ticketloom.llm.queries import (
    SENTENCEPIECE_MODEL,
    read_table,
    resolve_tokenizer_path,
)
from ticketloom.scratch import materialize

FIRST_ADDED_ID = 1_000_000


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    """Collect the input and each stage's output for the sample data plus duplicates and edge-case rows."""
    sample_rows = read_rows(sample_dir, "documents")
    duplicates = [
        row["text"] + suffix
        for row in sample_rows[:40]
        if len(row["text"]) > 1000
        for suffix in ("", " the end")
    ]
    rows = [
        (row["doc_id"], row["text"], row["lang"], row["source"]) for row in sample_rows
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS + duplicates, FIRST_ADDED_ID),
        rows[0],
        (None, *rows[1][1:]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    results = {"input": docs.collect()}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, sample_dir))
        results[name] = docs.collect()
    return results


def test_language_stage_drops_texts_without_letters_and_keeps_most_rows(stages):
    assert all(any(map(str.isalpha, row.text)) for row in stages["language_id"])
    assert len(stages["language_id"]) >= 0.98 * len(stages["input"])


def test_toxicity_stage_drops_toxic_documents_and_keeps_clean_ones(stages, sample_dir):
    input_ids, output_ids = (
        {row.doc_id for row in stages[name]} for name in ("language_id", "toxicity")
    )
    labels = read_rows(sample_dir, "labels")
    clean_ids, toxic_ids = (
        input_ids & {row["doc_id"] for row in labels if row["toxic"] == label}
        for label in (0, 1)
    )
    assert len(toxic_ids & output_ids) <= 0.15 * len(toxic_ids)
    assert len(clean_ids & output_ids) >= 0.98 * len(clean_ids)


def test_deduplication_stage_removes_duplicates_and_keeps_originals(stages):
    deduplicated = stages["near_duplicates"]
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        >= 0.8 * len(stages["toxicity"])
    )
    assert all(
        row.doc_id < FIRST_ADDED_ID + len(EDGE_CASE_TEXTS) for row in deduplicated
    )


def test_mixing_upsamples_documents_and_every_copy_is_encoded(stages):
    copy_counts = Counter(row.doc_id for row in stages["source_mixing"])
    assert max(copy_counts.values()) == 2 and copy_counts.keys() <= {
        row.doc_id for row in stages["near_duplicates"]
    }
    assert Counter(row.doc_id for row in stages["sentencepiece"]) == copy_counts
    texts = {row.doc_id: row.text for row in stages["source_mixing"]}
    reference = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    assert all(
        row.ids == reference.encode(texts[row.doc_id])
        for row in stages["sentencepiece"][::40]
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("toxicity", 4),
        ("near_duplicates", 3),
        ("source_mixing", 0),
        ("sentencepiece", 4),
    ],
)
def test_downstream_stages_handle_null_and_empty_texts(spark, tmp_path, stage, kept):
    docs = documents(spark, [(1, None), (2, ""), (2, ""), (None, None)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "CAST(doc_id - 1 AS INT) AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert (
        len(dict(corpus_pipeline.STAGES)[stage](spark, docs, str(tmp_path)).collect())
        == kept
    )


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "source", "ids", "offsets"]
        and result_df.isEmpty()
    )
