"""Toxicity scoring using a sentence-level support vector machine (SVM) with a subsequence string kernel.

The kernel of two sentences is the sum of the subsequence kernel over their distinct words, approximated with
Nyström landmarks. It is robust to insults obfuscated by inserted or deleted characters, such as ``id!ot`` and
``stuupid``. Words are deduplicated per sentence, so repeating a word that weakly resembles an insult adds nothing.

Labels may apply to single sentences or to longer texts. All sentences of a clean text are clean, but only some
sentences of a toxic text are toxic. Training therefore uses multiple-instance learning, alternating between
pseudo-labelling each text's highest-scoring sentences and refitting the SVM (Andrews, Tsochantaridis and Hofmann,
2002). A text's score is computed from its top sentence margins, so it is not diluted in longer texts.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    least,
    left,
    lit,
    log,
    log1p,
    xxhash64,
    zeroifnull,
)

from ticketloom.llm.arrays import (
    to_list_array,
    to_padded_matrix,
    lengths_to_offsets,
    from_list_array,
    combine_hashes,
    parent_indices,
    matrix_to_list_array,
    segment_sums,
)
from ticketloom.llm.linear import fit_logistic_regression, fit_linear_svm, sigmoid
from ticketloom.llm.prefixes import JaccardSimilarity
from ticketloom.llm.rows import freeing_shuffles, sample_training_examples
from ticketloom.llm.string_kernel import Landmarks, SubsequenceKernel
from ticketloom.llm.words import WordCache, hash_words, split_words
from ticketloom.llm.workers import (
    get_or_create_cached,
    map_batches,
    apply_text_udf,
    iter_text_slices,
)
from ticketloom.operators.ordering import top_per_group
from ticketloom.scratch import materialize, materialize_with_metrics

TOXICITY_THRESHOLD = 0.7

# Sentences and words that exceed these lengths are split into chunks.
_MAX_SENTENCE_WORDS = 40
_LONG_RUN = re.compile(r"\S{64}(?=\S)", re.ASCII)
_SPACED_LETTERS = re.compile(r"(?<!\S)(?:[^\W\d_] ){3,}[^\W\d_](?!\w)")
_NEEDS_RESPACING = r"\S{65}|(?:^|\s)\S \S \S \S"

# Margin of a sentence with no word similar to any landmark. Fixed, not learned, so unfamiliar text is always clean.
_CLEAN_MARGIN = -1.0
_TOP_K_SENTENCES = 3
_SENTENCES_PER_BATCH = 512
# Before calibration, a single sentence scores 0.5 at a margin of 0 and about 0.98 at a margin of 1.
_DEFAULT_CALIBRATION = (-4.0, 4.0, 1.0)

_STEM_LENGTHS = range(5, 9)
_MAX_INFORMATIVE_STEMS = 4000
_CANDIDATES_PER_TEXT = 8
# Log-likelihood ratio that about one stem in a million reaches by chance.
_SIGNIFICANCE_THRESHOLD = 12.0
# Minimum example count and toxic fraction for a word to count as an unambiguous insult.
_PLAIN_USES, _PLAIN_SHARE = 8, 0.98
# A higher weight improves recall on insults with a typo, but flags more harmless words one letter from an insult.
_SINGLE_WORD_WEIGHT = 4.0


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and strip non-letter characters."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"\PL+", "")


def _normalise_spacing(text: str) -> str:
    return _LONG_RUN.sub(
        r"\g<0> ", _SPACED_LETTERS.sub(lambda match: match[0].replace(" ", ""), text)
    )


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the flattened words, sentence offsets into the words, and text offsets into the sentences."""
    needs_respacing = pc.match_substring_regex(texts, _NEEDS_RESPACING)
    if needs_respacing.true_count:
        texts = pc.replace_with_mask(
            texts,
            needs_respacing,
            pa.array(
                map(_normalise_spacing, texts.filter(needs_respacing).to_pylist()),
                texts.type,
            ),
        )
    words, text_offsets = split_words(pc.replace_substring(texts, "\n", " . "))
    is_start = np.ones(len(words) + 1, bool)
    is_start[1:] = np.any(
        [np.asarray(pc.ends_with(words, terminator)) for terminator in ".!?"], axis=0
    )
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start)
    for long_idx in np.flatnonzero(np.diff(offsets) > _MAX_SENTENCE_WORDS):
        is_start[offsets[long_idx] : offsets[long_idx + 1] : _MAX_SENTENCE_WORDS] = True
    offsets = np.flatnonzero(is_start)
    return words, offsets, np.searchsorted(offsets, text_offsets)


def _first_occurrence_mask(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of each word's first occurrence in its sentence, given the hashes of the normalised words."""
    is_first = np.zeros(len(word_hashes), bool)
    is_first[
        np.unique(
            combine_hashes(word_hashes, parent_indices(offsets).astype(np.uint64)),
            return_index=True,
        )[1]
    ] = True
    return is_first


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. Per-landmark weights give sentence margins, which ``calibration`` maps to a score."""

    landmarks: Landmarks
    weights: np.ndarray
    calibration: tuple[float, ...] = _DEFAULT_CALIBRATION
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def score(self, text: Column | str) -> Column:
        """Score the text from 0 to 1 across all its sentences. Null or empty text scores the same as clean text."""
        return apply_text_udf(
            lambda texts: pa.array(sigmoid(self.evidence(texts) @ self.calibration)),
            "double",
            text,
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return calibration features per text: a bias term, the top excess margin, and the sum of the next few."""
        excess_margins = np.clip(self.worst_sentences(texts)[1] - _CLEAN_MARGIN, 0, 3)
        return np.column_stack(
            [np.ones(len(texts)), excess_margins[:, 0], excess_margins[:, 1:].sum(1)]
        )

    def worst_sentences(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's top-k sentences as word lists and a row of their margins, padded with null and -1."""
        words, offsets, text_offsets = _split_sentences(texts)
        word_hashes, contributions = map(
            np.asarray,
            get_or_create_cached(self.key, lambda: WordCache(self.weigh_words))(
                words
            ).flatten(),
        )
        margins = segment_sums(
            contributions * _first_occurrence_mask(word_hashes, offsets), offsets
        )
        order = np.append(np.lexsort((-margins, parent_indices(text_offsets))), -1)
        ranks = np.arange(_TOP_K_SENTENCES)
        top_indices = order[
            np.where(
                ranks < np.diff(text_offsets)[:, None],
                text_offsets[:-1, None] + ranks,
                -1,
            )
        ]
        sentences = to_list_array(words, offsets).take(
            pa.array(top_indices.ravel(), mask=top_indices.ravel() < 0)
        )
        return sentences, np.append(margins, 0)[top_indices] + _CLEAN_MARGIN

    def weigh_words(self, words: pa.Array) -> pa.StructArray:
        """Return a hash of each word's normalised ``form`` and its contribution to the sentence ``margin``."""
        normalised = _normalise_words(words).dictionary_encode()
        columns = [
            hash_words(normalised.dictionary),
            self.landmarks.project(normalised.dictionary, self.weights).round(9),
        ]
        return pa.StructArray.from_arrays(columns, ["form", "margin"]).take(
            normalised.indices
        )


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate examples sharing most of their bottom-k shingle hashes, so their words don't all look predictive."""

    def bottom_k_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles[:6].view(np.int64)
                for shingles in JaccardSimilarity().shingles(texts)
            ]
        )

    keyed = examples.withColumn("example", xxhash64("text", "label"))
    shingle_hashes = keyed.select(
        "example",
        "label",
        explode_outer(apply_text_udf(bottom_k_shingles, "array<long>", "text")),
    )
    is_first = col("example") == F.min("example").over(
        Window.partitionBy("label", "col")
    )
    first_seen_rates = (
        shingle_hashes.select("example", is_first.cast("int").alias("first"))
        .groupBy("example")
        .avg("first")
    )
    return materialize(
        keyed.join(
            broadcast(first_seen_rates.filter("`avg(first)` >= 0.5")),
            "example",
            "left_semi",
        )
    )


def _explode_words(examples: DataFrame) -> DataFrame:
    def extract_normalised_words(texts: pa.Array) -> pa.Array:
        words, offsets, text_offsets = _split_sentences(texts)
        encoded = words.dictionary_encode()
        return to_list_array(
            _normalise_words(encoded.dictionary).take(encoded.indices),
            offsets[text_offsets],
        )

    words = explode_outer(
        array_distinct(
            apply_text_udf(extract_normalised_words, "array<string>", "text")
        )
    )
    return examples.select("example", "label", words.alias("word")).filter("word != ''")


def _find_toxic_candidates(
    occurrences: DataFrame, base_rate: float, limit: int
) -> list[str]:
    """Return the words most predictive of toxic examples, scoring each word by its most informative stem."""
    stems = array_distinct(
        array(concat("word", lit(" ")), *(left("word", lit(n)) for n in _STEM_LENGTHS))
    )
    stemmed = occurrences.withColumn("stem", explode(stems))
    rate = avg("label")
    divergence = rate * log(rate / base_rate) + zeroifnull(
        (1 - rate) * log((1 - rate) / (1 - base_rate))
    )
    informative_stems = (
        stemmed.select("stem", "example", "label")
        .distinct()
        .groupBy("stem")
        .agg(rate.alias("rate"), F.round(count("*") * divergence, 9).alias("strength"))
        .filter(col("rate") > (1 + base_rate) / 2)
        .orderBy(desc("strength"), "stem")
        .limit(_MAX_INFORMATIVE_STEMS)
    )
    toxic_matches = stemmed.filter("label = 1").join(
        broadcast(informative_stems), "stem"
    )
    strengths = toxic_matches.groupBy("example", "word").agg(
        F.max("strength").alias("strength")
    )
    ranked = top_per_group(
        strengths,
        ["example"],
        [desc("strength"), "word"],
        _CANDIDATES_PER_TEXT,
        "place",
    )
    min_strength = least(
        lit(_SIGNIFICANCE_THRESHOLD),
        0.8 * F.max("strength").over(Window.partitionBy("example")),
    )
    candidates = ranked.withColumn("enough", min_strength).filter("strength >= enough")
    totals = candidates.groupBy("word").agg(
        (count("*") * F.max("strength")).alias("total")
    )
    return [row.word for row in totals.orderBy(desc("total"), "word").take(limit)]


def _select_unambiguous_insults(
    occurrences: DataFrame, candidates: list[str]
) -> list[str]:
    """Return the candidates that are toxic regardless of context, preserving their order."""
    by_word = occurrences.filter(col("word").isin(candidates)).groupBy("word")
    is_unambiguous = dict(
        by_word.agg(
            (count("*") >= _PLAIN_USES) & (avg("label") >= _PLAIN_SHARE)
        ).collect()
    )
    return [word for word in candidates if is_unambiguous[word]]


def _split_insult_halves(insults: list[str], candidates: list[str]) -> list[str]:
    """Return the distinct first and second halves of the insults, excluding any that are toxic candidates."""
    halves = (
        half
        for word in insults
        for half in (word[: (len(word) + 1) // 2], word[len(word) // 2 :])
    )
    return [half for half in dict.fromkeys(halves) if half not in candidates]


def _find_hard_negatives(
    occurrences: DataFrame, candidates: Landmarks, excluded: list[str], limit: int
) -> list[str]:
    """Return the frequent words in clean examples that are most similar to the toxic candidates."""
    similarity_fn = partial(candidates.project, onto=np.ones(len(candidates.words)))
    score = F.round(
        apply_text_udf(lambda words: pa.array(similarity_fn(words)), "double", "word")
        * log1p("count"),
        9,
    )
    clean_counts = (
        occurrences.filter((col("label") == 0) & ~col("word").isin(excluded))
        .groupBy("word")
        .count()
    )
    return [
        row.word
        for row in clean_counts.withColumn("likeness", score)
        .orderBy(desc("likeness"), "word")
        .take(limit)
    ]


def _fit_initial_model(
    kernel: SubsequenceKernel, candidates: list[str], negatives: list[str]
) -> ToxicityModel:
    """Fit a model in which one toxic candidate raises a sentence's margin from -1 to +1 and negatives add nothing."""
    landmarks = Landmarks(kernel, candidates + negatives)
    targets = 2.0 * (np.arange(len(landmarks.words)) < len(candidates))
    return ToxicityModel(
        landmarks, landmarks.whitening @ (landmarks.whitening.T @ targets)
    )


def _insert_typo(word: str, seed: int) -> str:
    """Insert one letter into the word, with ``seed`` determining the letter and its position."""
    position = seed // 26 % max(len(word) - 1, 1) + 1
    return word[:position] + chr(ord("a") + seed % 26) + word[position:]


def _build_single_word_examples(
    insults: list[str], halves: list[str], landmarks: Landmarks
) -> pa.Table:
    """Build synthetic one-word sentences: insults with a typo at each position are toxic, and their halves are clean.

    Insults tend to co-occur. Without these examples, the SVM would need several at once to predict with confidence.
    """
    typos = [
        _insert_typo(word, 27 * position)
        for word in insults
        for position in range(min(len(word) - 1, 26))
    ]
    features = landmarks.project(
        pa.array(typos + halves, pa.string()), landmarks.whitening.astype(np.float32)
    )
    labels = np.repeat([1, 0], [len(typos), len(halves)])
    weights = np.full(len(features), _SINGLE_WORD_WEIGHT)
    return pa.table(
        {"label": labels, "weight": weights, "features": matrix_to_list_array(features)}
    )


def _compute_features(
    sentences: pa.Array, model: ToxicityModel, slipped: bool
) -> pa.Array:
    words = _normalise_words(sentences.flatten())
    offsets = lengths_to_offsets(sentences.value_lengths().to_numpy())
    is_first = _first_occurrence_mask(hash_words(words), offsets)
    words = words.filter(is_first)
    offsets = lengths_to_offsets(is_first)[offsets]
    if slipped:
        is_toxic = model.weigh_words(words).field("margin").to_numpy() > 0.5
        seeds = segment_sums(hash_words(words), offsets)[parent_indices(offsets)][
            is_toxic
        ].tolist()
        typos = pa.array(
            map(_insert_typo, words.filter(is_toxic).to_pylist(), seeds), words.type
        )
        words = pc.replace_with_mask(words, is_toxic, typos)
    encoded = words.dictionary_encode()
    word_features = model.landmarks.project(
        encoded.dictionary, model.landmarks.whitening.astype(np.float32)
    )
    return matrix_to_list_array(
        segment_sums(word_features[encoded.indices.to_numpy()], offsets)
    )


def _pseudo_label_sentences(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    """Yield labelled Nyström features for each clean text's top sentence and each toxic text's likely toxic ones.

    As augmentation, a toxic text's top sentence is emitted again at a lower weight, with typos in its toxic words.
    """
    is_top = np.arange(_TOP_K_SENTENCES) == 0
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            sentences, margins = model.worst_sentences(texts)
            in_toxic_text = batch["label"][row_slice].to_numpy()[:, None] == 1
            is_toxic = in_toxic_text & (margins > -0.3)
            for label, weight, mask in [
                (0, 1.0, ~in_toxic_text & is_top),
                (1, 1.0, is_toxic),
                (1, 0.5, is_toxic & is_top),
            ]:
                selected = sentences.filter(mask.ravel()).drop_null()
                for start in range(0, len(selected), _SENTENCES_PER_BATCH):
                    features = _compute_features(
                        selected[start : start + _SENTENCES_PER_BATCH],
                        model,
                        slipped=weight < 1,
                    )
                    constants = {
                        "label": [label] * len(features),
                        "weight": [weight] * len(features),
                    }
                    yield pa.record_batch({**constants, "features": features})


def _refit_model(
    landmarks: Landmarks, sentences: pa.Table, cost: float
) -> ToxicityModel:
    features = from_list_array(sentences["features"])[0].reshape(
        len(sentences), landmarks.whitening.shape[1]
    )
    weights = fit_linear_svm(
        features,
        sentences["label"].to_numpy(),
        cost * sentences["weight"].to_numpy(),
        _CLEAN_MARGIN,
    )
    return ToxicityModel(landmarks, landmarks.whitening @ weights)


def _self_train(
    model: ToxicityModel,
    examples: DataFrame,
    labelled: pa.Table,
    cost: float,
    passes: int,
) -> ToxicityModel:
    """Alternately pseudo-label sentences and refit on them plus ``labelled``, which accumulates the clean ones."""
    for _ in range(passes):
        label_fn = partial(_pseudo_label_sentences, model=model)
        sentences = map_batches(
            examples, label_fn, "label long, weight double, features array<float>"
        ).toArrow()
        labelled = labelled.cast(sentences.schema)
        model = _refit_model(
            model.landmarks, pa.concat_tables([sentences, labelled]), cost
        )
        labelled = pa.concat_tables(
            [labelled, sentences.filter(pc.field("label") == 0)]
        )
    return model


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    num_landmarks: int = 512,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    cost: float = 2.0,
    passes: int = 2,
) -> ToxicityModel:
    """Train on the full text of at most ``max_examples`` documents whose ``toxic`` value in ``labels`` is 1 or 0.

    Other labels, null ids and null texts are ignored. Duplicate rows and texts count once, and a text with both
    labels counts in both classes. If either class is missing, the model flags nothing as toxic. Each pass
    collects at most four vectors of length ``num_landmarks`` per example to the driver.

    Up to half of the landmarks are toxic candidates. The rest are insult halves and similar-looking clean words.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    with freeing_shuffles(docs.sparkSession):
        examples = _drop_near_duplicate_examples(
            sample_training_examples(docs, valid_labels, max_examples)
        )
        occurrences, metrics = materialize_with_metrics(
            _explode_words(examples), toxic=avg("label")
        )
        candidates = (
            _find_toxic_candidates(occurrences, metrics["toxic"], num_landmarks // 2)
            if 0 < (metrics["toxic"] or 0) < 1
            else []
        )
        if not candidates:
            return ToxicityModel(Landmarks(kernel, []), np.zeros(0))
        insults = _select_unambiguous_insults(occurrences, candidates)
        halves = _split_insult_halves(insults, candidates)[: num_landmarks // 8]
        selected = candidates + halves
        hard_negatives = _find_hard_negatives(
            occurrences,
            Landmarks(kernel, candidates),
            selected,
            num_landmarks - len(selected),
        )
    model = _fit_initial_model(kernel, candidates, halves + hard_negatives)
    model = _self_train(
        model,
        examples,
        _build_single_word_examples(insults, halves, model.landmarks),
        cost,
        passes,
    )
    pa.default_memory_pool().release_unused()
    evidence = apply_text_udf(
        lambda texts: matrix_to_list_array(model.evidence(texts)),
        "array<double>",
        "text",
    )
    calibration_data = examples.select("label", evidence.alias("evidence")).toArrow()
    features = to_padded_matrix(calibration_data["evidence"], len(_DEFAULT_CALIBRATION))
    return replace(
        model,
        calibration=tuple(
            fit_logistic_regression(
                features, calibration_data["label"].to_numpy(), _DEFAULT_CALIBRATION
            )
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") < threshold)
