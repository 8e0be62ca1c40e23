"""Test the string kernel against its definition, and the classifier on held-out documents.

All insults are synthetic.
"""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from staylift.frames import create_small_df
from staylift.llm.sentences import Sentences
from staylift.llm.string_kernel import Landmarks, SubsequenceKernel
from staylift.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    score_documents,
    train_toxicity,
)
from tests.llm.corpora import documents, make_edge_case_rows, make_random_text
from tests.support import assert_rows_equal

INSULTS = ["gronkwit", "fuzzwad", "dwerbish", "clodfry"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_text_with_insults(rng: random.Random, *insults: str) -> str:
    sentences = [
        make_random_text(rng, rng.randint(4, 12)) for _ in range(rng.randint(2, 9))
    ]
    for index, insult in zip(rng.sample(range(len(sentences)), len(insults)), insults):
        sentences[index] += f" {insult} {make_random_text(rng, 2)}"
    return ". ".join(sentences)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    insult_counts = [rng.choice((0, 0, 0, 1, 2)) for _ in range(600)]
    rows = [
        (n, make_text_with_insults(rng, *rng.choices(INSULTS, k=k)))
        for n, k in enumerate(insult_counts)
    ]
    labels = [(n, int(count > 0)) for n, count in enumerate(insult_counts)]
    labels += [
        labels[0],
        (None, 1),
        (-1, 0),
        (-2, 1),
        (-3, None),
        (-4, 7),
        (-5, 0),
        (9999, 1),
    ]
    settings = ToxicitySettings(documents_per_class=300, harmless_landmarks=64)
    docs_df = documents(spark, rows + make_edge_case_rows())
    return train_toxicity(
        docs_df, create_small_df(spark, labels, LABELS_SCHEMA), settings
    )


@pytest.mark.parametrize("kernel", [SubsequenceKernel(), SubsequenceKernel(2, 4, 0.5)])
def test_trie_computes_gap_weighted_kernel(kernel):
    def extract_features(sentence: str) -> Counter:
        features = Counter()
        for word in (f" {word} " for word in sentence.split(" ")):
            for indices in combinations(range(len(word)), kernel.length):
                if (
                    gaps := indices[-1] - indices[0] + 1 - kernel.length
                ) <= kernel.max_gaps:
                    weight = kernel.decay**gaps / kernel.norms(np.array(len(word)))
                    features[tuple(word[index] for index in indices)] += weight
        return features

    words = ["banana", "bandana", "été中文", "a"]
    sentences = ["", "a", "banana bandana", "xbanxana ana", "été中文😀 z", "na " * 9000]
    expected = np.array(
        [
            [
                sum(
                    sentence_features[key] * value
                    for key, value in extract_features(word).items()
                )
                for word in words
            ]
            for sentence_features in map(extract_features, sentences)
        ]
    )
    landmarks = Landmarks(words, kernel)
    coefficients = np.array([1.0, -2.0, 0.5, 3.0])
    assert landmarks.kernel_rows(pa.array(sentences)) == pytest.approx(
        expected, rel=1e-5
    )
    weighted_sums = landmarks.expansion(pa.array(sentences), coefficients)
    assert weighted_sums == pytest.approx(expected @ coefficients, rel=1e-4)
    gram = landmarks.kernel_rows(pa.array(words))
    whitened = gram @ landmarks.whitening()
    assert whitened @ whitened.T == pytest.approx(gram, abs=1e-4)


def test_sentences_normalise_obfuscation_and_deduplicate_words():
    texts = ["So so, SO b.a.d! w o r d\none,two", None, "", "a1 a2 a3 a4 a5 a6"]
    sentences = Sentences(pa.array(texts), max_words=4)
    assert sentences.firsts.tolist() == [0, 3, 4, 5, 7]
    assert sentences.texts(np.arange(7)).to_pylist() == [
        *("so bad", "word o r d", "onetwo one two", "", "", "a1 a2 a3 a4", "a5 a6")
    ]


@pytest.mark.parametrize(
    "disguise",
    [
        str,
        str.upper,
        ".".join,
        " ".join,
        lambda w: f"{w[:3]}x{w[3:]}",
        lambda w: w[:4] + w[3:],
    ],
    ids=["plain", "shouted", "dotted", "spaced", "inserted", "doubled"],
)
def test_detects_obfuscated_insults_in_held_out_documents(spark, model, disguise):
    rng = random.Random(1)
    rows = [
        (k, make_text_with_insults(rng, *[disguise(rng.choice(INSULTS))] * k))
        for k in (0, 1) * 100
    ]
    predictions = (
        score_documents(documents(spark, rows), model)
        .select("doc_id", "predicted")
        .toPandas()
    )
    assert (predictions.doc_id == predictions.predicted).mean() >= 0.97


def test_score_is_invariant_to_unicode_variants_and_combining_marks(spark, model):
    insult = INSULTS[0]
    variants = [
        "".join(chr(ord(a) + ord(char) - ord("a")) for char in insult) for a in "aⓐａ𝐚"
    ]
    variants += [
        mark.join(insult) for mark in "\N{COMBINING LONG STROKE OVERLAY}\u0301\u200b"
    ]
    docs_df = documents(
        spark, [(0, f"bake {variant} limo. nu {variant}") for variant in variants]
    )
    ((score,),) = score_documents(docs_df, model).select("score").distinct().collect()
    assert score > 0.5


def test_keeps_edge_case_rows_and_drops_long_text_ending_in_insults(spark, model):
    toxic_row = (
        7,
        make_random_text(random.Random(2), 100_000) + ". You gronkwit. You clodfry",
    )
    docs_df = documents(spark, [*make_edge_case_rows(), toxic_row])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(filtered_df.select("doc_id", "text"), make_edge_case_rows())
    assert (
        score_documents(docs_df, model).where("score BETWEEN 0 AND 1").count()
        == docs_df.count()
    )
    assert score_documents(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(-5, 1)], [(-1, 0), (-2, 1)]])
def test_keeps_all_documents_when_training_data_is_insufficient(spark, labels):
    docs_df = documents(spark, make_edge_case_rows()[:7])
    assert (
        drop_toxic(
            docs_df,
            train_toxicity(docs_df, create_small_df(spark, labels, LABELS_SCHEMA)),
        ).count()
        == 7
    )
