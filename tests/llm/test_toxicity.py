"""The toxicity model detects held-out and obfuscated insults. The sentences and insults are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from ticketloom.llm.queries import score_toxicity
from ticketloom.llm.string_kernel import Landmarks, SubsequenceKernel
from ticketloom.llm.toxicity import drop_toxic, fit_toxicity_model
from ticketloom.scratch import create_literal_table

INSULTS = ["nitwit", "blockhead", "numbskull"]
CLEAN_WORDS = "you are a the kind reader block head number skill with nice friend today thanks for writing".split()


def labels(spark, rows):
    return with_conflicting_columns(
        create_literal_table(spark, rows, "doc_id long, toxic int")
    )


def scores(spark, model, texts):
    return [
        score
        for _, score in to_sorted_tuples(
            documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    sentences = [
        rng.sample(CLEAN_WORDS, 6) + [rng.choice(INSULTS)] * (n % 2) for n in range(240)
    ]
    rows = [
        (n, " ".join(rng.sample(words, len(words))) + ".")
        for n, words in enumerate(sentences)
    ]
    label_rows = [(n, n % 2) for n in range(240)] + [
        (0, 0),
        (None, 1),
        (2, None),
        (4, 7),
        (300, 1),
        (301, 0),
        (999, 1),
    ]
    docs = documents(spark, [*rows, rows[0], (300, None), (301, ""), (None, "nobody")])
    return fit_toxicity_model(with_conflicting_columns(docs), labels(spark, label_rows))


def test_kernel_matches_brute_force():
    kernel = SubsequenceKernel()
    words = ["nitwit", "nitxwit", "banana", "bandana", "é", "", "aaaaaaa"]

    def compute_subsequence_weights(word):
        weights, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(padded[i] for i in indices)] += kernel.decay**gaps
        norm = np.linalg.norm(list(weights.values()))
        return {sequence: weight / norm for sequence, weight in weights.items()}

    vectors = [compute_subsequence_weights(word) for word in words]
    cosines = np.array(
        [
            [sum(weight * b.get(key, 0) for key, weight in a.items()) for b in vectors]
            for a in vectors
        ]
    )
    landmarks = Landmarks(kernel, words)
    features = landmarks.project(pa.array(words), landmarks.whitening)
    assert features @ features.T == pytest.approx(cosines**kernel.degree, abs=1e-9)


def test_held_out_recall_and_false_positive_rate(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")
    }
    predictions = score_toxicity(spark, sample_dir).collect()
    assert len(predictions) == len(read_rows(sample_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    eval_pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean([predicted for toxic, predicted in eval_pairs if toxic]) >= 0.75
    assert np.mean([predicted for toxic, predicted in eval_pairs if not toxic]) <= 0.03


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "n i t w i t",
        *"NITWIT n.i.t.w.i.t nitxwit blocck-head bl0ckhead numbskuull numbskul".split(),
    ]
    assert (
        min(
            scores(
                spark, model, [f"Thanks for writing, {word}!" for word in obfuscated]
            )
        )
        >= 0.7
    )


def test_detects_individual_insults_that_always_cooccur_in_training(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.sample(CLEAN_WORDS, 12) + rng.sample(INSULTS, 3) * (n % 2)))
        for n in range(120)
    ]
    model = fit_toxicity_model(
        documents(spark, rows), labels(spark, [(n, n % 2) for n in range(120)])
    )
    *toxic_scores, clean_score = scores(
        spark,
        model,
        [f"You are a {word}." for word in [*INSULTS, "numbsxkull", "friend"]],
    )
    assert min(toxic_scores) >= 0.7 and clean_score < 0.3


def test_edge_case_and_lookalike_texts_are_not_flagged(spark, model):
    assert (
        max(
            scores(
                spark, model, [*EDGE_CASE_TEXTS, "The block head number with skill."]
            )
        )
        < 0.3
    )


def test_repeating_a_word_within_a_sentence_does_not_change_score(spark, model):
    words = ["blocked", "numbs", "skull", "nitwit"]
    baseline_scores = scores(spark, model, words)
    assert max(baseline_scores[:-1]) < 0.3
    assert scores(
        spark, model, [f"{word} {word.upper()}, " * 20 for word in words]
    ) == pytest.approx(baseline_scores)


def test_detects_insult_at_end_of_long_text(spark, model):
    (score,) = scores(
        spark, model, ["thanks for writing kind reader " * 100_000 + "nitwit"]
    )
    assert score >= 0.7


def test_drop_toxic_preserves_columns_and_duplicate_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(1, "you nitwit"), (2, "nice"), (2, "nice"), (None, None)])
    )
    clean_df = drop_toxic(docs, model)
    assert clean_df.columns == docs.columns and to_sorted_tuples(
        clean_df.select("doc_id")
    ) == [(None,), (2,), (2,)]
    assert drop_toxic(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize("marks", [[], [(1, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, marks):
    model = fit_toxicity_model(
        documents(spark, [(1, "you nitwit")]), labels(spark, marks)
    )
    assert max(scores(spark, model, ["you nitwit", None])) < 0.1
