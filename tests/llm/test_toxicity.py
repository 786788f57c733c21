"""Test the string kernel against a reference and the classifier on obfuscated and held-out insults.

The insulting sentences are synthetic test data.
"""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from callsight.llm.queries import toxicity_scores
from callsight.llm.subsequences import DECAY, KernelMachine, NystroemFeatureMap
from callsight.llm.toxicity import (
    ToxicityModel,
    fit_sentences,
    fit_toxicity,
    extract_normalized_words,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    compute_holdout_recall,
    generate_text,
    table,
)
from tests.support import assert_rows

INSULTS = ["idiot", "stupid", "worthless", "moron"]
WORDS = ["idiot", "idxiot", "a", "banana", "idiom", "aaaaaaaaaaaaaaaa", "crétin"]


def compute_cosine_similarity(left, right):
    def extract_features(word):
        features, padded = Counter(), f"|{word}|"
        for i, j, k in combinations(range(len(padded)), 3):
            features[padded[i] + padded[j] + padded[k]] += DECAY ** (k - i - 2)
        return features

    a = extract_features(left)
    b = extract_features(right)
    return (
        sum(a[key] * b[key] for key in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )


@pytest.fixture(scope="module")
def model(spark):
    clean = [
        f"you are {generate_text(n, 6)} it was an idiom about a worthy student"
        for n in range(300)
    ]
    toxic = [f"you are {generate_text(-n, 3)} {INSULTS[n % 4]}" for n in range(1, 61)]
    train_df = table(
        spark, text=[*clean, *toxic, None, "x"], label=[0] * 300 + [1] * 61 + [None]
    )
    return ToxicityModel(fit_sentences(train_df))


def test_kernel_embedding_and_subsequence_weights_match_reference():
    feature_map = NystroemFeatureMap(WORDS)
    expected = np.array(
        [[compute_cosine_similarity(left, right) for right in WORDS] for left in WORDS]
    )
    embeddings = feature_map.embed(WORDS)
    np.testing.assert_allclose(feature_map.kernel(WORDS), expected, atol=1e-5)
    np.testing.assert_allclose(embeddings @ embeddings.T, expected, atol=1e-4)
    coefficients = embeddings[0] - embeddings[4]
    unseen_words = ["idiots", "nab", "zzz"]
    classifier = KernelMachine(feature_map.subsequence_weights(coefficients), 0.5)
    expected_margins = feature_map.embed(unseen_words) @ coefficients + 0.5
    np.testing.assert_allclose(
        classifier.margins(unseen_words), expected_margins, atol=1e-4
    )


def test_normalization_removes_punctuation_and_spaces_within_words():
    lines = pa.array(["You I.D.I.O.T, 42!", "", "so d u m b", "x", "... É"])
    expected = [["you", "idiot"], [], ["so", "dumb"], ["x"], ["é"]]
    assert extract_normalized_words(lines).to_pylist() == expected


def test_flags_obfuscated_insults_but_not_similar_words(spark, model):
    toxic = [
        "IDIOT",
        "i d i o t",
        "m*o*r*o*n",
        "stuupid",
        "stupzid",
        "worthhless",
        "wortless",
    ]
    clean = ["idiom", "worthy", "student", generate_text("unseen", 40)]
    rows = [(n, f"you are {word}, you {word}") for n, word in enumerate(toxic + clean)]
    scored_df = score_toxicity(documents(spark, rows), model).select(
        "doc_id", "predicted"
    )
    assert_rows(scored_df, [(n, int(n < len(toxic))) for n, _ in rows])


def test_handles_edge_case_rows_and_insults_at_end_of_long_text(spark, model):
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 9005]
    long_text = "you are a worthy student. " * 40_000 + "Moron, moron!"
    actual = score_toxicity(documents(spark, [*rows, (1, long_text)]), model).collect()
    expected = [(1, 1), *[(doc_id, 0) for doc_id, _ in rows]]
    assert_rows([(row.doc_id, row.predicted) for row in actual], expected)
    worst_words = {row.doc_id: row.worst_word for row in actual}
    assert [worst_words[1], worst_words[9001], worst_words[9002]] == [
        "moron",
        None,
        None,
    ]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_holdout_recall_meets_threshold(spark, large_dir):
    recall = compute_holdout_recall(
        toxicity_scores(spark, large_dir), large_dir, "toxic", 0, of=5
    )
    assert recall[0] >= 0.98 and recall[1] >= 0.85


def test_does_not_flag_benign_words_from_duplicated_toxic_text(spark):
    duplicate_text = generate_text("copied", 300)
    clean = [generate_text(n, 40) for n in range(400)]
    toxic = [f"{generate_text(-n, 40)} {INSULTS[n % 4]}" for n in range(1, 41)]
    toxic += [
        f"{replace_words(duplicate_text, [n], n)} idiot stupid moron" for n in range(20)
    ]
    labels_df = table(spark, doc_id=range(460), label=[0] * 400 + [1] * 60)
    model = fit_toxicity(documents(spark, list(enumerate(clean + toxic))), labels_df)
    scored_df = score_toxicity(
        documents(spark, [(0, duplicate_text), (1, "how worthless")]), model
    )
    assert_rows(scored_df.select("doc_id", "predicted"), [(0, 0), (1, 1)])


def test_flags_held_out_insults_when_duplicates_are_a_third_of_training_data(spark):
    duplicate_text = f"{generate_text('copied', 1_500)} idiot"
    clean = [generate_text(n, 40) for n in range(376)]
    toxic = [f"{generate_text(f'toxic {n}', 40)} {INSULTS[n % 4]}" for n in range(24)]
    toxic += [duplicate_text] * 100 + [
        replace_words(duplicate_text, [n], n) for n in range(100)
    ]
    labels_df = table(spark, doc_id=range(600), label=[0] * 376 + [1] * 224)
    model = fit_toxicity(documents(spark, list(enumerate(clean + toxic))), labels_df)
    held_out = [
        f"{generate_text(f'held out {n}', 40)} {INSULTS[n % 4]}" for n in range(20)
    ]
    held_out += [
        generate_text("copied", 1_500),
        *[generate_text(f"held out {n}", 40) for n in range(20)],
    ]
    scored_df = score_toxicity(documents(spark, list(enumerate(held_out))), model)
    assert_rows(
        scored_df.select("doc_id", "predicted"), [(n, int(n < 20)) for n in range(41)]
    )


def test_learns_rare_and_long_insults(spark):
    rare_insults = ["nincompoop", "buffoon", "goodfornothingblockhead"]
    toxic = [f"you are a {word}" for word in INSULTS * 15 + rare_insults]
    clean = [f"you are a {generate_text(n, 6)}" for n in range(300)]
    train_df = table(
        spark, text=clean + toxic, label=[0] * len(clean) + [1] * len(toxic)
    )
    model = ToxicityModel(fit_sentences(train_df))
    scored_df = score_toxicity(
        documents(spark, list(enumerate([clean[0], *INSULTS, *rare_insults]))), model
    )
    assert_rows(
        scored_df.select("doc_id", "predicted"), [(n, int(n > 0)) for n in range(8)]
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([0, 0], 0.25)])
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, [(0, "some words"), (1, None)])
    model = fit_toxicity(docs_df, table(spark, doc_id=range(len(labels)), label=labels))
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert scores == pytest.approx([score] * 2, abs=1e-4)
