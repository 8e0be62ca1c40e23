"""Toxicity classification with a sentence-level SVM and a subsequence string kernel.

The kernel is approximated with Nyström landmarks: the words most predictive of toxic documents,
and the benign words most similar to them. The SVM assigns each sentence a margin, and a document
is scored on its highest margins, since averaging would dilute a single toxic sentence. Document
length enters only as a log feature, to correct for false positives in long documents.

Labels are usually per document, so training uses multiple-instance learning: all sentences of a
clean document are negatives, and positives are found by alternating scoring and fitting (Andrews,
Tsochantaridis and Hofmann, 2002). A labelled sentence is treated as a one-sentence document. Half
of the toxic sentences are augmented with an obfuscated copy that has characters inserted in words.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    make_valid_utf8,
    sqrt,
    xxhash64,
)

from staylift.frames import broadcast_if_small, checkpointed, union_all
from staylift.functions.sql import exprs
from staylift.llm.arrays import to_padded_matrix, chunk_by_bytes
from staylift.llm.sentences import Sentences
from staylift.llm.string_kernel import Landmarks, SubsequenceKernel

# Bytes of text per batch. Each distinct word is scored only once per batch.
_BATCH_BYTES = 1 << 23

# Number of highest-margin sentences used to score a document.
_TOP_K_SENTENCES = 3

# Longer words are still scored, but cannot be selected as landmarks.
_MAX_LANDMARK_LENGTH = 32


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity model.

    `documents_per_class` caps the labelled training documents, which are sampled by id hash.
    `sentences_per_class` caps the solver's working set: the toxic sentences, plus the hard
    negatives (highest-margin clean sentences) accumulated across the `passes` over the sample.
    """

    documents_per_class: int = 5000
    sentences_per_class: int = 6000
    passes: int = 2
    suspect_landmarks: int = 256
    harmless_landmarks: int = 512
    sentence_words: int = 16
    penalty: float = 1.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel SVM whose margins are `bias + landmarks.kernel_rows(sentences) @ coefficients`.

    `calibration` holds the weights that map a document's `evidence` features to log-odds.
    """

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float
    sentence_words: int
    calibration: np.ndarray | None = None

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null text is treated as empty."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = chunk_by_bytes(texts, _BATCH_BYTES)
            evidence = np.vstack([self.examine(chunk)[0] for chunk in chunks])
            return pa.array(_sigmoid((evidence * self.calibration).sum(axis=1)))

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the score.
        return toxicity.asNondeterministic()(make_valid_utf8(text))

    def examine(self, texts: pa.Array) -> tuple[np.ndarray, Sentences, np.ndarray]:
        """Return the evidence features, the sentences, and each text's top-k sentence indices.

        The features are the top-k margins, the log sentence count, and a constant 1 for the
        intercept. Missing sentences are treated as empty.
        """
        sentences = Sentences(texts, self.sentence_words)
        word_scores = self.landmarks.expansion(sentences.forms, self.coefficients)
        margins = self.bias + np.add.reduceat(
            word_scores[sentences.words], sentences.starts[:-1]
        )
        counts = np.diff(sentences.firsts)[:, None]
        ranks = np.arange(_TOP_K_SENTENCES)
        order = np.lexsort((-margins, np.repeat(np.arange(len(texts)), counts.ravel())))
        top_indices = order[sentences.firsts[:-1, None] + np.minimum(ranks, counts - 1)]
        top_margins = np.where(
            ranks < counts,
            margins[top_indices],
            np.minimum(margins[top_indices], self.bias),
        )
        return (
            np.hstack([top_margins, np.log(counts), np.ones_like(counts)]),
            sentences,
            top_indices,
        )


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the columns `score` (0 to 1) and `predicted` (1 if `score >= 0.5`, else 0).

    The score depends only on `text`. Other columns and duplicate rows are preserved.
    """
    scored_df = documents.withColumn("score", model.score(col("text")))
    return scored_df.withColumn("predicted", expr("int(score >= 0.5)"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_documents` predicts as toxic, leaving the rest unchanged."""
    return documents.filter(model.score(col("text")) < 0.5)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a model on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    Other labels and null ids are ignored. An id with conflicting labels is treated as toxic, and an
    id with several texts uses the first in sort order. If either class is missing, or no word
    discriminates between them, the returned model classifies every text as clean.
    """
    sample_df = _sample_labelled_documents(
        documents, labels, settings.documents_per_class
    )
    toxic_count, clean_count = sample_df.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    model = (
        _build_initial_model(sample_df, toxic_count, clean_count, settings)
        if toxic_count and clean_count
        else None
    )
    if model is None:
        fallback_calibration = np.append(
            np.zeros(_TOP_K_SENTENCES + 1), -math.log(clean_count + 2)
        )
        return ToxicityModel(
            Landmarks([""], settings.kernel), np.zeros(1), 0.0, 1, fallback_calibration
        )

    landmarks = model.landmarks
    whitening = model.landmarks.whitening()
    seen_negatives, negative_features = set(), []
    for _ in range(settings.passes):
        positives, hard_negatives = _select_training_sentences(
            _compute_evidence(sample_df, model), settings
        )
        positives += map(_obfuscate_sentence, positives[::2])
        new_negatives = pa.array(
            sorted(set(hard_negatives) - seen_negatives), pa.string()
        )
        seen_negatives.update(hard_negatives)
        negative_features.append(landmarks.kernel_rows(new_negatives) @ whitening)
        features = np.vstack(
            [landmarks.kernel_rows(pa.array(positives)) @ whitening, *negative_features]
        )
        features = np.pad(features, ((0, 0), (0, 1)), constant_values=1)
        is_positive = np.arange(len(features)) < len(positives)
        weights = _minimise(_squared_hinge, features, is_positive, settings.penalty)
        model = replace(model, coefficients=whitening @ weights[:-1], bias=weights[-1])
    return replace(model, calibration=_fit_calibration(sample_df, model))


def _fit_calibration(sample_df: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Fit logistic regression on the evidence, adding obfuscated copies of half the toxic rows."""
    evidence_table = _compute_evidence(sample_df, model).toArrow().sort_by("doc_id")
    toxic_subset = evidence_table.filter(evidence_table["toxic"])[::2]
    obfuscated = pa.array(
        map(_obfuscate_sentence, pc.list_flatten(toxic_subset["sentences"]).to_pylist())
    )
    margins = model.bias + model.landmarks.expansion(
        obfuscated, model.coefficients
    ).reshape(-1, _TOP_K_SENTENCES)
    augmented = to_padded_matrix(toxic_subset["evidence"])
    augmented[:, :_TOP_K_SENTENCES] = np.sort(
        np.minimum(margins, augmented[:, :_TOP_K_SENTENCES])
    )[:, ::-1]
    evidence = np.vstack([to_padded_matrix(evidence_table["evidence"]), augmented])
    is_toxic = np.append(
        evidence_table["toxic"].to_numpy(), np.ones(len(toxic_subset), bool)
    )
    return _minimise(_logistic, evidence, is_toxic, penalty=1)


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    valid_labels_df = (
        labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) = 1 AS toxic"))
    )
    sampled_labels_df = union_all(
        valid_labels_df.filter(class_filter)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for class_filter in ("toxic", "NOT toxic")
    )
    return checkpointed(
        documents.select("doc_id", make_valid_utf8("text").alias("text"))
        .join(broadcast_if_small(sampled_labels_df, 2 * max_per_class), "doc_id")
        .groupBy(xxhash64("doc_id").alias("doc_id"), "toxic")
        .agg(F.min("text").alias("text"))
        .coalesce(documents.sparkSession.sparkContext.defaultParallelism)
    )


def _build_initial_model(
    sample_df: DataFrame, toxic_count: int, clean_count: int, settings: ToxicitySettings
) -> ToxicityModel | None:
    """Select the landmarks and fit them to a target of 2 for toxic words and 0 for benign words.

    Each toxic document votes for its highest-lift words, and a toxic landmark needs more than one
    vote. This prevents a mislabelled or heavily duplicated document from filling the toxic
    landmarks with its entire vocabulary.
    """
    words_df = sample_df.mapInArrow(
        _extract_distinct_words, "doc_id long, toxic boolean, words array<string>"
    )
    words_df = checkpointed(words_df).selectExpr(
        "doc_id", "toxic", "explode(words) AS word"
    )
    lift_sql = f"count_if(toxic) / {toxic_count} / ((count_if(NOT toxic) + 1) / {clean_count} + 1 / {toxic_count})"
    word_stats_df = checkpointed(
        words_df.filter(f"length(word) <= {_MAX_LANDMARK_LENGTH}")
        .groupBy("word")
        .agg(*exprs(f"{lift_sql} AS lift", "count_if(NOT toxic) AS clean"))
    )
    candidates_df = word_stats_df.filter("lift > 0.5").orderBy(desc("lift"), "word")
    max_candidates = 16 * settings.suspect_landmarks
    votes_df = (
        words_df.filter("toxic")
        .join(
            broadcast_if_small(candidates_df.limit(max_candidates), max_candidates),
            "word",
        )
        .selectExpr("word", "lift / max(lift) OVER (PARTITION BY doc_id) AS share")
        .filter("share >= 0.5")
        .groupBy("word")
        .agg(expr("sum(cast(share AS decimal(10, 9))) AS votes"))
        .filter("votes > 1")
    )
    toxic_words = _collect_top_values(
        votes_df, desc("votes"), "word", settings.suspect_landmarks
    )
    if not toxic_words:
        return None

    similarity = _make_similarity_udf(Landmarks(toxic_words, settings.kernel))(
        col("word")
    )
    benign_df = word_stats_df.filter(
        (col("clean") > 1) & ~col("word").isin(toxic_words)
    )
    benign_df = benign_df.withColumn("risk", similarity**2 * sqrt("clean"))
    benign_words = _collect_top_values(
        benign_df, desc("risk"), "word", settings.harmless_landmarks
    )
    landmarks = Landmarks(toxic_words + benign_words, settings.kernel)
    targets = np.repeat([2.0, 0.0], [len(toxic_words), len(benign_words)])
    return ToxicityModel(
        landmarks,
        _fit_landmark_coefficients(landmarks, targets),
        -1.0,
        settings.sentence_words,
    )


def _make_similarity_udf(landmarks: Landmarks) -> Callable[[Column], Column]:
    coefficients = _fit_landmark_coefficients(landmarks, np.ones(len(landmarks.words)))

    @arrow_udf("double")
    def compute_similarity(words: pa.Array) -> pa.Array:
        return pa.array(landmarks.expansion(words, coefficients))

    return compute_similarity


def _fit_landmark_coefficients(landmarks: Landmarks, targets: np.ndarray) -> np.ndarray:
    """Fit kernel ridge regression coefficients so that the landmarks score close to `targets`."""
    gram = landmarks.kernel_rows(pa.array(landmarks.words))
    return np.linalg.solve(gram + 0.05 * np.eye(len(targets)), targets)


def _collect_top_values(
    df: DataFrame, order_by: Column, column: str, limit: int
) -> list[str]:
    return [
        row[0]
        for row in df.orderBy(order_by, column).limit(limit).select(column).collect()
    ]


def _extract_distinct_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _split_large_batches(batches):
        words = Sentences(batch["text"], 1 << 30).distinct_words()
        yield batch.select(["doc_id", "toxic"]).append_column("words", words)


def _compute_evidence(sample_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `evidence` features and its top-k `sentences` in matching order."""
    schema = (
        "doc_id long, toxic boolean, evidence array<double>, sentences array<string>"
    )
    return sample_df.mapInArrow(partial(_compute_evidence_batches, model), schema)


def _compute_evidence_batches(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_large_batches(batches):
        evidence, sentences, top_indices = model.examine(batch["text"])
        batch = batch.select(["doc_id", "toxic"])
        columns = {
            "evidence": evidence.ravel(),
            "sentences": sentences.texts(top_indices.ravel()),
        }
        for name, values in columns.items():
            offsets = np.arange(0, len(values) + 1, len(values) // len(batch))
            batch = batch.append_column(name, pa.ListArray.from_arrays(offsets, values))
        yield batch


def _split_large_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in chunk_by_bytes(batch["text"], _BATCH_BYTES):
            yield batch.slice(texts.offset, len(texts))


def _select_training_sentences(
    evidence_df: DataFrame, settings: ToxicitySettings
) -> tuple[list[str], list[str]]:
    """Select positive sentences from toxic documents and hard negatives from clean documents.

    A toxic document contributes its top sentence, plus other top-k sentences with positive margins.
    """
    sentences_df = checkpointed(
        evidence_df.selectExpr(
            "toxic", "evidence", "posexplode(sentences) AS (place, sentence)"
        )
        .filter("NOT toxic OR place = 0 OR evidence[place] > 0")
        .groupBy("toxic", "sentence")
        .agg(expr("max(evidence[place]) AS margin"))
    )
    max_positives = settings.sentences_per_class
    negatives_per_pass = settings.sentences_per_class // settings.passes
    return (
        _collect_top_values(
            sentences_df.filter("toxic"),
            xxhash64("sentence"),
            "sentence",
            max_positives,
        ),
        _collect_top_values(
            sentences_df.filter("NOT toxic"),
            desc("margin"),
            "sentence",
            negatives_per_pass,
        ),
    )


def _obfuscate_sentence(sentence: str) -> str:
    """Insert an underscore, which no landmark contains, into each word over three characters."""
    sentence_hash = zlib.crc32(sentence.encode())
    insertions = (
        (word, 1 + sentence_hash % max(1, len(word) - 1))
        for word in sentence.split(" ")
    )
    return " ".join(
        f"{word[:pos]}_{word[pos:]}" if len(word) > 3 else word
        for word, pos in insertions
    )


def _minimise(
    loss: Callable, features: np.ndarray, is_positive: np.ndarray, penalty: float
) -> np.ndarray:
    """Return weights that minimise `penalty` times the total loss plus half their squared norm."""
    signed_features = (
        features * np.where(is_positive, 1, -1).astype(features.dtype)[:, None]
    )

    def objective(weights: np.ndarray) -> float:
        return (
            penalty * loss(signed_features @ weights)[0].sum(dtype=float)
            + weights @ weights / 2
        )

    # Newton's method with backtracking: halve each step until the objective does not increase.
    weights = np.zeros(signed_features.shape[1], signed_features.dtype)
    for _ in range(50):
        _, gradients, curvatures = loss(signed_features @ weights)
        scaled_features = (
            signed_features[curvatures > 0]
            * np.sqrt(penalty * curvatures[curvatures > 0])[:, None]
        )
        hessian = scaled_features.T @ scaled_features + np.eye(
            len(weights), dtype=signed_features.dtype
        )
        step = np.linalg.solve(hessian, penalty * gradients @ signed_features + weights)
        prev_objective = objective(weights)
        while (new_objective := objective(weights - step)) > prev_objective:
            step /= 2
        weights -= step
        if prev_objective - new_objective < 1e-6 * prev_objective:
            break
    return weights.astype(float)


def _squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge loss and its first and second derivatives at each margin."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2 * np.sign(slack)


def _logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    error_prob = _sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
