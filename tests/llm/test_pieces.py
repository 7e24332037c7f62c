"""Test that ids, offsets and decoded texts match the ``sentencepiece`` library, with and without a character map."""

import hashlib
from importlib.resources import files

import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from tests.helpers import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from ticketloom.llm.charmap import Normaliser
from ticketloom.llm.pieces import PieceModel
from ticketloom.llm.queries import (
    SENTENCEPIECE_MODEL,
    encode_sentence_pieces,
    resolve_tokenizer_path,
)


def _encode_proto_field(field_number, value):
    """Encode a length-delimited Protocol Buffers field."""
    size, varint_prefix = len(value), b""
    while size > 127:
        size, varint_prefix = size >> 7, varint_prefix + bytes([size & 127 | 128])
    return bytes([field_number << 3 | 2]) + varint_prefix + bytes([size]) + value


def _build_model_variants():
    """Return the serialized base model and variants with different normalisation settings appended."""
    base_model = PieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL)).content
    character_map = _encode_proto_field(
        2, (files("sentencepiece") / "package_data" / "nmt_nfkc_cf.bin").read_bytes()
    )
    remove_extra_whitespaces = b"\x20\x01"
    no_dummy_prefix = b"\x18\x00"
    no_byte_fallback = _encode_proto_field(2, b"\x98\x02\x00")
    return {
        "plain": base_model,
        "mapped": base_model + _encode_proto_field(3, character_map + no_dummy_prefix),
        "squeezed": base_model
        + _encode_proto_field(3, character_map + remove_extra_whitespaces)
        + _encode_proto_field(1, _encode_proto_field(1, "ΟΔ".encode()) + b"\x18\x04"),
        "unknowns": base_model.replace(b"\x15\0\0\0\0\x18\x06", b"\x15\0\0\0\0\x18\x03")
        + no_byte_fallback,
    }


MODELS = _build_model_variants()


@pytest.mark.parametrize("variant", MODELS)
def test_edge_case_ids_and_offsets_match_sentencepiece(spark, variant):
    reference = SentencePieceProcessor(model_proto=MODELS[variant])
    model = PieceModel(MODELS[variant], variant)
    texts = EDGE_CASE_TEXTS if variant == "plain" else EDGE_CASE_TEXTS[:-1] * 2
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    encoded = (
        docs.select(model.encode("text", round_trip=True).alias("found"))
        .toArrow()["found"]
        .to_pylist()
    )
    for text, actual in zip(texts, encoded, strict=True):
        expected = reference.encode_as_offset_mapping((text or "").encode())
        assert actual["ids"] == expected["ids"]
        assert (
            list(zip(actual["offsets"], actual["offsets"][1:])) == expected["offsets"]
        )
        assert actual["decoded"] == (reference.decode(expected["ids"]) or "")


@pytest.mark.parametrize("variant", ["plain", "mapped", "squeezed"])
def test_normalisation_and_alignment_match_sentencepiece(variant):
    reference = SentencePieceProcessor(model_proto=MODELS[variant])
    normalise = Normaliser(MODELS[variant])

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(
        strategies.text(" \taeAΟΔ\u0301\u0308\u00a0¨\u200b▁ﬁ½ｶﾞ가\x00")
        | strategies.text()
    )
    def assert_matches_reference(text):
        normalised, alignment = normalise(text.encode())
        expected, expected_alignment = reference.normalize(
            text.encode(), with_offsets=True
        )
        assert normalised == expected
        assert not normalised or alignment.tolist() == expected_alignment

    assert_matches_reference()


def test_encode_decode_round_trip(spark):
    model = PieceModel(MODELS["plain"], "plain")
    docs = documents(spark, [(1, " Héllo,\n🙂 "), (None, None)])
    assert to_sorted_tuples(docs.select(model.decode(model.encode("text")["ids"]))) == [
        ("",),
        (" Héllo,\n🙂 ",),
    ]
    null_ids_df = spark.sql("VALUES (array(264, NULL)), (NULL) AS lists(ids)")
    assert to_sorted_tuples(null_ids_df.select(model.decode("ids"))) == [("",), ("a",)]
    assert docs.limit(0).select(model.encode("text")).isEmpty()


def test_sample_digests_match_sentencepiece(spark, sample_dir):
    reference = SentencePieceProcessor(model_proto=MODELS["plain"])
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = reference.encode(row["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), reference.decode(ids))
        ]
        expected.append((row["doc_id"], len(ids), *digests, len(row["text"].encode())))
    assert to_sorted_tuples(encode_sentence_pieces(spark, sample_dir)) == sorted(
        expected
    )
