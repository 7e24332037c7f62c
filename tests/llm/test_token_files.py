"""Token files store exactly the tokenizer's ids in document order and support zero-copy random access."""

import zlib
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies
from tokenizers import Tokenizer

from tests.helpers import settings, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from ticketloom.llm.queries import (
    WORD_TOKENIZER,
    pack_token_files,
    resolve_tokenizer_path,
)
from ticketloom.llm.token_files import (
    TokenFile,
    _Encoder,
    read_document_spans,
    read_token_index,
    write_token_files,
)


def expected_spans(rows, tokenizer_name, end_id):
    """Return each row's token span and the concatenated token ids. Rows must be in file order."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    spans = []
    all_ids = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        spans.append((doc_id, len(all_ids), len(ids), zlib.crc32(np.array(ids, "<u4"))))
        all_ids += ids
    return spans, all_ids


def test_sample_spans_match_reference(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    )
    assert (
        to_sorted_tuples(pack_token_files(spark, sample_dir))
        == expected_spans(rows, WORD_TOKENIZER, 2)[0]
    )


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [(WORD_TOKENIZER, True, 2), ("byte_bpe_50k.json", False, 70_000)],
)
def test_edge_case_rows_round_trip_across_sequences_batches_and_files(
    spark, tmp_path, name, by_word, end_id
):
    texts = [*EDGE_CASE_TEXTS[:-1], EDGE_CASE_TEXTS[-1][:100_000]]
    rows = [*enumerate(texts, -3), (50, "again"), (50, "again"), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows[::-1]))
    output_dir = str(tmp_path / "token files")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            docs,
            output_dir,
            resolve_tokenizer_path(name),
            end_id,
            16,
            batch_sequences=3,
            by_word=by_word,
        )
    spans, expected_ids = expected_spans(rows, name, end_id)
    assert (
        sorted(
            to_sorted_tuples(read_document_spans(spark, output_dir)),
            key=lambda span: span[1],
        )
        == spans
    )

    index = to_sorted_tuples(read_token_index(spark, output_dir))
    actual_ids = []
    assert len(index) > 1
    for file_name, _, sequence_count, token_count, start_offset in index:
        allocated_bytes = pa.total_allocated_bytes()
        token_file = TokenFile(f"{output_dir}/{file_name}")
        views = [token_file[i] for i in range(len(token_file))]
        assert pa.total_allocated_bytes() <= allocated_bytes
        assert (len(views), len(actual_ids)) == (sequence_count, start_offset)
        assert {
            len(view["input_ids"].to_numpy(zero_copy_only=True)) for view in views
        } == {16}
        actual_ids += [
            token
            for view in views
            for token in view["input_ids"].filter(view["attention_mask"]).to_pylist()
        ]
        assert len(actual_ids) == start_offset + token_count
    assert actual_ids == expected_ids


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer_json = Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    word_encoder = _Encoder(tokenizer_json, by_word=True)
    text_encoder = _Encoder(tokenizer_json, by_word=False)
    latin1_text = strategies.text(
        strategies.characters(max_codepoint=255) | strategies.sampled_from(" 'st")
    )

    @hypothesis.settings(max_examples=300, deadline=None, derandomize=True)
    @hypothesis.given(
        strategies.lists(latin1_text) | strategies.lists(strategies.text())
    )
    def assert_encodings_match(texts):
        actual, expected = (
            encode(pa.array(texts, pa.string()))
            for encode in (word_encoder, text_encoder)
        )
        assert all(map(np.array_equal, actual, expected))

    assert_encodings_match()


def test_empty_input_produces_no_spans_and_existing_output_is_rejected(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "tokens"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    write_token_files(*args)
    assert read_document_spans(spark, args[1]).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(*args)
