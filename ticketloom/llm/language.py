"""Language identification with error-correcting output codes.

Each language is assigned a codeword, and one binary classifier over character n-grams is trained per bit.
A text is labelled with the language whose codeword is nearest to the predicted bits under loss-weighted
decoding (Escalera, Pujol and Radeva, 2008), which tolerates a few misclassified bits.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from math import ceil, log2
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode_outer

from ticketloom.llm.arrays import (
    combine_hashes,
    parent_indices,
    matrix_to_list_array,
    slices_by_weight,
    segment_sums,
)
from ticketloom.llm.rows import sample_training_examples
from ticketloom.llm.words import WordCache, code_points, split_words
from ticketloom.llm.workers import (
    get_or_create_cached,
    map_batches,
    apply_text_udf,
    iter_text_slices,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_NUM_FEATURES = 1 << 17
_SPACE = ord(" ")
# Fraction of each language's n-grams assumed to come from any language, such as names and quotes.
_SMOOTHING_WEIGHT = 0.02
# Pseudo-count added to each text's n-gram total, so very short texts get small margins.
_PRIOR_NGRAMS = 12
# Inverse softmax temperature: how quickly the score drops as another codeword's distance approaches the best.
_SHARPNESS = 12.0


def build_codewords(num_languages: int) -> np.ndarray:
    """Return a +1/-1 codeword per language: exhaustive for up to seven, otherwise the best of many random codes."""
    if num_languages <= 7:
        splits = np.arange(1, max(2, 1 << num_languages >> 1))
        return np.where(splits >> np.arange(num_languages)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(0)
    balanced_code = np.repeat(
        np.arange(num_languages)[:, None] % 2 * 2 - 1,
        ceil(10 * log2(num_languages)),
        axis=1,
    )
    candidate_codes = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(candidate_codes, key=lambda code: np.triu(code @ code.T, 1).max())


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed n-grams starting at each character (0 for none), a letter mask and the word offsets.

    Case is ignored, and any character other than a letter or combining mark is treated as a word boundary.
    """
    chars, offsets = code_points(pc.utf8_lower(words))
    categories = np.zeros(chars.max(initial=0) + 1, "U1")
    unique_chars = np.flatnonzero(np.bincount(chars))
    categories[unique_chars] = [category(chr(char))[0] for char in unique_chars]
    is_letter = (categories == "L")[chars]
    normalised = np.where(is_letter | (categories == "M")[chars], chars, _SPACE).astype(
        np.uint64
    )
    padded = np.pad(normalised, (0, _MAX_NGRAM_LENGTH), constant_values=_SPACE)

    features = np.zeros((_MAX_NGRAM_LENGTH, len(normalised)), np.int32)
    hashes = np.zeros_like(normalised)
    is_valid = normalised != _SPACE
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = combine_hashes(hashes, padded[shift:][: len(normalised)])
        if shift == 1:
            is_valid = is_valid | (padded[1:][: len(normalised)] != _SPACE)
        elif shift > 1:
            is_valid = is_valid & (padded[shift - 1 :][: len(normalised)] != _SPACE)
        features[shift] = (
            hashes % np.uint64(_NUM_FEATURES - 1) + np.uint64(1)
        ) * is_valid
    return features, is_letter, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["label"].unique():
            counts = np.zeros(_NUM_FEATURES)
            for _, texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["label"], language))
            ):
                word_counts = split_words(texts)[0].value_counts()
                features, _, offsets = _extract_ngrams(word_counts.field("values"))
                frequencies = word_counts.field("counts").to_numpy()[
                    parent_indices(offsets)
                ]
                counts += sum(
                    np.bincount(row, frequencies, _NUM_FEATURES) for row in features
                )
            seen = np.flatnonzero(counts[1:]) + 1
            yield pa.record_batch(
                {
                    "label": pa.repeat(language, len(seen)),
                    "feature": seen,
                    "n": counts[seen],
                }
            )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier: codewords, n-gram weights per bit and per-language decoding weights (``trust``)."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def identify(self, text: Column | str, min_gap: float = 0.02) -> Column:
        """Classify the full text, returning a struct of ``lang``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous``.

        A text is ambiguous if its distances to the two nearest codewords differ by less than ``min_gap``.
        Ties go to the language that sorts first. Null texts and texts without letters are labelled ``und``,
        with score 0 and ``ambiguous`` false. The same applies to every text if there was no training data.
        """
        return_type = (
            "struct<lang: string, score: double, runner_up: string, ambiguous: boolean>"
        )
        return apply_text_udf(
            partial(self._identify, min_gap=min_gap), return_type, text
        )

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the exponential loss of the predicted bits for each text and language, weighted by ``trust``."""
        positive_weights = self.trust * (self.code > 0)
        negative_weights = self.trust * (self.code < 0)
        return (
            np.exp(-margins) @ positive_weights.T + np.exp(margins) @ negative_weights.T
        )

    def _word_evidence(self, words: pa.Array) -> pa.Array:
        """Return each word's summed weight per bit, followed by its n-gram count and letter count."""
        evidence = np.zeros((len(words), self.code.shape[1] + 2), np.float32)
        for chunk in slices_by_weight(pc.binary_length(words).to_numpy(), 1 << 16):
            features, is_letter, offsets = _extract_ngrams(words[chunk])
            columns = [
                sum(self.weights.take(row, axis=0) for row in features),
                (features > 0).sum(0),
                is_letter,
            ]
            evidence[chunk] = segment_sums(np.column_stack(columns), offsets)
        return pa.FixedSizeListArray.from_arrays(evidence.ravel(), evidence.shape[1])

    def _margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-bit margins, clipped to [-1, 1], and whether it contains a letter."""
        words, offsets = split_words(texts)
        evidence = get_or_create_cached(
            self.key, lambda: WordCache(self._word_evidence)
        )(words)
        totals = segment_sums(
            evidence.flatten().to_numpy().reshape(-1, evidence.type.list_size), offsets
        ).astype(float)
        return (
            np.clip(totals[:, :-2] / (totals[:, -2:-1] + _PRIOR_NGRAMS), -1, 1),
            totals[:, -1] > 0,
        )

    def _bits(self, texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(np.sign(self._margins(texts)[0]))

    def _identify(self, texts: pa.Array, min_gap: float) -> pa.Array:
        margins, has_letter = self._margins(texts)
        is_identified = has_letter & bool(self.languages)
        # Pad with two distant sentinel entries so that a best match and a runner-up always exist.
        labels = np.array([*self.languages, None, None], object)
        distances = np.pad(
            self.distances(margins), ((0, 0), (0, 2)), constant_values=100
        )
        order = np.argsort(distances.round(12), axis=1, kind="stable")
        gaps = np.take_along_axis(distances, order, 1) - distances.min(1, keepdims=True)
        columns = {
            "lang": pa.array(
                np.where(is_identified, labels[order[:, 0]], UNDETERMINED), pa.string()
            ),
            "score": is_identified / np.exp(-_SHARPNESS * gaps).sum(1),
            "runner_up": pa.array(
                np.where(is_identified, labels[order[:, 1]], None), pa.string()
            ),
            "ambiguous": is_identified & (gaps[:, 1] < min_gap),
        }
        return pa.record_batch(columns).to_struct_array()


def _fit_bit_weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Fit naive Bayes weights for each bit, scaled so that the two classes have mean n-gram weights of +1 and -1."""
    weights = np.zeros((_NUM_FEATURES, code.shape[1]), np.float32)
    if len(code) < 2:
        return weights
    ngram_probs = counts / counts.sum(1, keepdims=True)
    smoothed = ngram_probs + _SMOOTHING_WEIGHT * (
        ngram_probs.mean(0) + 1 / _NUM_FEATURES
    )
    for bit, is_positive in enumerate(code.T > 0):
        log_odds = np.log(
            smoothed[is_positive].mean(0) / smoothed[~is_positive].mean(0)
        )
        expected_log_odds = ngram_probs @ log_odds
        pos_mean = expected_log_odds[is_positive].mean()
        neg_mean = expected_log_odds[~is_positive].mean()
        weights[1:, bit] = (2 * log_odds[1:] - pos_mean - neg_mean) / max(
            pos_mean - neg_mean, 1e-6
        )
    return weights


def fit_language_model(docs: DataFrame, max_examples: int = 20_000) -> LanguageModel:
    """Fit a model on the full ``text`` and ``lang`` of at most ``max_examples`` documents, balanced by language.

    Documents with a null id, text or language are ignored, and duplicates count once. The driver collects one
    table of ``_NUM_FEATURES`` counts per language.
    """
    examples = sample_training_examples(
        docs, docs.select("doc_id", col("lang").alias("label")), max_examples
    )
    partial_counts = map_batches(
        examples, _count_ngrams, "label string, feature long, n double"
    )
    totals = (
        partial_counts.groupBy("label", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(totals["label"].unique().to_pylist())
    counts = np.zeros((len(languages), _NUM_FEATURES))
    language_indices = pc.index_in(
        totals["label"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, totals["feature"].to_numpy()] = totals["n"].to_numpy()

    code = build_codewords(len(languages))
    accuracy = np.full(code.shape, 0.5)
    model = LanguageModel(languages, code, _fit_bit_weights(counts, code), accuracy)
    predictions = examples.select(
        "label", posexplode_outer(apply_text_udf(model._bits, "array<double>", "text"))
    )
    for language, bit, mean_sign in (
        predictions.groupBy("label", "pos").avg("col").collect()
    ):
        if language in languages:
            language_idx = languages.index(language)
            accuracy[language_idx, bit] = max(
                (1 + code[language_idx, bit] * mean_sign) / 2, 0.01
            )
    return replace(model, trust=accuracy / accuracy.sum(1, keepdims=True))


def filter_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows whose text contains a letter and has an unambiguous language, preserving all columns."""
    prediction = model.identify("text")
    return docs.filter((prediction["lang"] != UNDETERMINED) & ~prediction["ambiguous"])
