"""Test language identification: held-out accuracy, bit error correction, and ambiguous or undetermined texts."""

import random

import numpy as np
import pytest

from tests.helpers import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from ticketloom.llm.language import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    filter_identified,
)
from ticketloom.llm.queries import identify_languages

# Ten synthetic languages with disjoint syllable sets.
SYLLABLES = {
    f"l{n}": [consonant + vowel for vowel in "aeiou"]
    for n, consonant in enumerate("bdfgklmnpт")
}


def generate_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.identify("text")
    )
    return [prediction for _, prediction in to_sorted_tuples(predictions_df)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(language, 30, n), language)
        for n, language in enumerate(list(SYLLABLES) * 4)
    ]
    edge_cases = [
        (None, "nobody", "zz"),
        (100, None, "zz"),
        (101, "unnamed", None),
        (102, "123", "digits"),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows + edge_cases)), max_examples=35
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    predictions = identify_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
    assert np.mean([row.ambiguous for row in predictions]) <= 0.005
    assert all(0 <= row.score <= 1 for row in predictions)


def test_fit_learns_all_languages_from_bounded_sample_and_ignores_invalid_rows(
    spark, model
):
    assert model.languages == sorted(SYLLABLES)
    predictions = predict_languages(
        spark,
        model,
        [generate_text(language, 12, seed=99).upper() for language in SYLLABLES],
    )
    assert [(language, ambiguous) for language, _, _, ambiguous in predictions] == [
        (name, False) for name in SYLLABLES
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    for text, prediction in zip(
        EDGE_CASE_TEXTS, predict_languages(spark, model, EDGE_CASE_TEXTS)
    ):
        if any(character.isalpha() for character in text or ""):
            assert prediction[0] in SYLLABLES and 0 < prediction[1] <= 1
        else:
            assert prediction == ("und", 0.0, None, False)


def test_prediction_uses_full_text(spark, model):
    ((language, *_),) = predict_languages(
        spark, model, [generate_text("l1", 2000) + " " + generate_text("l2", 20_000)]
    )
    assert language == "l2"


def test_tie_predicts_first_language_and_is_filtered_as_ambiguous(spark):
    symmetric_model = fit_language_model(
        documents(spark, [(1, "bbb bb", "second"), (2, "ddd dd", "first")])
    )
    assert predict_languages(spark, symmetric_model, ["bbb ddd"]) == [
        ("first", 0.5, "second", True)
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [(1, "bbb ddd"), (2, "bb bbb"), (2, "bb bbb"), (3, None), (4, "7")]
        )
    )
    filtered_df = filter_identified(docs, symmetric_model)
    assert filtered_df.columns == docs.columns and to_sorted_tuples(
        filtered_df.select("doc_id")
    ) == [(2,), (2,)]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "alone", "en")], ("en", 1.0))]
)
def test_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(documents(spark, rows))
    assert predict_languages(spark, model, ["word"]) == [(*expected, None, False)]
    assert predict_languages(spark, model, []) == []


@pytest.mark.parametrize("languages", [4, 7, 8, 60])
def test_decoding_corrects_bit_errors(languages):
    codewords = build_codewords(languages)
    num_bits = codewords.shape[1]
    num_errors = max(1, num_bits // 8)
    noisy = codewords * np.random.default_rng(0).permuted(
        np.tile(np.arange(num_bits) >= num_errors, (languages, 1)) * 2 - 1, axis=1
    )
    model = LanguageModel(
        [], codewords, np.zeros(0), np.full(codewords.shape, 1 / num_bits)
    )
    assert model.distances(noisy).argmin(1).tolist() == list(range(languages))
