"""Tests for the accuracy of trained models and approximations, and for small or empty inputs."""

from collections import Counter, defaultdict
from hashlib import md5

import numpy as np
import pytest
from pyspark.sql import functions as F

from callsight import schemas
from callsight.learning.calls import (
    classify_topics,
    predict_follow_up_risk,
    predict_topics,
)
from callsight.learning.classifier import is_held_out
from callsight.learning.clusters import cluster_voice_embeddings
from callsight.learning.temperature import fit_temperature
from callsight.learning.topics import discover_topics
from callsight.learning.voice import (
    ProsodyEmotionModel,
    train_emotion_head,
    train_prosody_classifier,
)
from callsight.operators.segments import classify_segments
from callsight.queries import models, reports
from callsight.queries.audio_sql import DECODED_SCORES
from callsight.queries.models_sql import EMOTIONS_BY_WEEK
from callsight.queries.reports_sql import CALL_FINDINGS, CALL_OVERVIEW, IS_SCORED
from callsight.sources.inputs import Dataset
from tests import sound
from tests.support import (
    assert_rows,
    create_duckdb_connection,
    create_df,
    read_table_rows,
)

# File names that hash to the training and held-out splits, respectively.
TRAINED, HELD_OUT = "b", "a"


def column(folder, table, key_col, value_col):
    return {row[key_col]: row[value_col] for row in read_table_rows(folder, table)}


def compute_accuracy_gain(rows, labels):
    """Return held-out accuracy minus the majority-class baseline for (key, held_out, prediction) rows."""
    labelled = [
        (is_test, pred, labels[key]) for key, is_test, pred in rows if labels.get(key)
    ]
    ((majority_label, _),) = Counter(
        label for is_test, _, label in labelled if not is_test
    ).most_common(1)
    held_out = [(pred, label) for is_test, pred, label in labelled if is_test]
    assert len(held_out) >= 50
    return np.mean(
        [(pred == label) - (majority_label == label) for pred, label in held_out]
    )


def get_calls_with_text(folder):
    segments = read_table_rows(folder, "transcript_segments")
    return sorted(
        {s["audio_filename"] for s in segments if s["text"] is not None} - {None}
    )


def create_scores_df(spark, *rows):
    return create_df(
        spark, schemas.SCORES, [{"score_id": i, **row} for i, row in enumerate(rows)]
    )


def test_hash_split_holds_out_a_quarter_of_names(spark):
    names = spark.range(200).select(F.col("id").cast("string").alias("name"))
    for name, held_out in names.select("name", is_held_out("name")).collect():
        assert held_out == (md5(name.encode()).hexdigest()[0] in "0123")


@pytest.mark.parametrize(
    ("folder", "least"), [("sample_dir", 0.2), ("large_dir", 0.35)]
)
def test_emotion_head(spark, request, folder, least):
    folder = request.getfixturevalue(folder)
    rows = models.emotion_head_training(spark, folder).collect()
    labels = column(folder, "segment_scores", "score_id", "reviewed_label")
    assert compute_accuracy_gain([row[:3] for row in rows], labels) >= least
    assert all(1 / 8 <= row.probability <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, workspace):
    scores = Dataset(spark, sample_dir).segment_scores()
    corrupted_label = F.when(is_held_out("audio_filename"), "bored").otherwise(
        F.col("reviewed_label")
    )
    expected = train_emotion_head(scores, workspace.path("honest"))
    actual = train_emotion_head(
        scores.withColumn("reviewed_label", corrupted_label), workspace.path("misled")
    )
    assert_rows(actual, expected.collect())


@pytest.mark.parametrize(("label", "belief"), [(None, None), ("sad", 1.0)])
def test_emotion_head_with_zero_or_one_training_label(spark, workspace, label, belief):
    scores = create_scores_df(
        spark,
        {"audio_filename": TRAINED, "embedding": [1.0] * 16, "reviewed_label": label},
        {"audio_filename": HELD_OUT, "embedding": [2.0] * 16, "reviewed_label": "calm"},
        {"audio_filename": TRAINED, "embedding": [1.0] * 15, "reviewed_label": "calm"},
        {"audio_filename": TRAINED, "embedding": [None] * 16, "reviewed_label": "calm"},
        {"audio_filename": None, "embedding": [1.0] * 16, "reviewed_label": "calm"},
    )
    actual = train_emotion_head(scores, workspace.path("model"))
    assert_rows(actual, [(0, False, label, belief), (1, True, label, belief)])


def test_prosody_classifier_beats_baseline_and_matches_at_inference(
    spark, large_dir, workspace
):
    data = Dataset(spark, large_dir)
    path = workspace.path("model")
    rows = train_prosody_classifier(
        data.segment_scores(), data.audio_files(), path
    ).collect()
    assert (
        compute_accuracy_gain(
            rows, column(large_dir, "segment_scores", "score_id", "reviewed_label")
        )
        >= 0.2
    )

    segments = data.segment_scores().drop("logits")
    predictions = classify_segments(
        segments, data.audio_files(), ProsodyEmotionModel.from_saved(path)
    )
    valid = predictions.filter(F.col("reason") == "Valid").select(
        "score_id", "emotion_label"
    )
    assert_rows(valid, [(row.score_id, row.predicted_label) for row in rows])


def test_audio_training_covers_all_valid_segments(spark, rough_dir):
    signals = sound.signals(read_table_rows(rough_dir, "audio_files"))
    expected = [
        (score["score_id"],)
        for score in read_table_rows(rough_dir, "segment_scores")
        if (clip := sound.cut(score, signals)) and sound.reason(clip[1]) == "Valid"
    ]
    assert_rows(
        models.emotion_audio_training(spark, rough_dir).select("score_id"), expected
    )


@pytest.mark.parametrize(
    ("folder", "least"), [("sample_dir", 0.2), ("large_dir", 0.45)]
)
def test_topic_classifier(spark, request, folder, least):
    folder = request.getfixturevalue(folder)
    rows = models.call_topic_classifier(spark, folder).collect()
    assert sorted(row.file_name for row in rows) == get_calls_with_text(folder)
    assert (
        compute_accuracy_gain(
            rows, column(folder, "call_reviews", "file_name", "reviewed_topic")
        )
        >= least
    )


def test_saved_topic_model_reproduces_predictions(spark, tiny_dir, workspace):
    data = Dataset(spark, tiny_dir)
    path = workspace.path("model")
    expected = classify_topics(data.transcript_segments(), data.call_reviews(), path)
    actual = predict_topics(data.transcript_segments(), path)
    assert_rows(actual, expected.drop("held_out").collect())


def test_topic_classifier_handles_unseen_words_and_empty_text(spark, workspace):
    rows = [
        (TRAINED, "LEFT", "refill"),
        (HELD_OUT, "LEFT", "zzz"),
        ("c", None, ""),
        ("d", "LEFT"),
    ]
    reviews = create_df(
        spark, schemas.REVIEWS, [(TRAINED, "refill"), (HELD_OUT, "other")]
    )
    actual = classify_topics(
        create_df(spark, schemas.SEGMENTS, rows), reviews, workspace.path("model")
    )
    assert_rows(
        actual.drop("held_out"), [(name, "refill") for name in (TRAINED, HELD_OUT, "c")]
    )


@pytest.mark.parametrize(
    ("folder", "least"), [("sample_dir", 0.01), ("large_dir", 0.15)]
)
def test_sentiment_distillation(spark, request, folder, least):
    folder = request.getfixturevalue(folder)
    rows = models.patient_sentiment_distillation(spark, folder).collect()
    findings = create_duckdb_connection(folder).sql(CALL_FINDINGS)
    teacher_labels = dict(findings.select("file_name, patient_sentiment").fetchall())
    actual_labels = [(row.file_name, row.teacher_sentiment) for row in rows]
    assert_rows(
        actual_labels,
        [(name, teacher_labels.get(name)) for name in get_calls_with_text(folder)],
    )
    assert (
        compute_accuracy_gain(
            [(*row[:2], row.predicted_sentiment) for row in rows], teacher_labels
        )
        >= least
    )


def test_follow_up_risk_meets_auc_and_calibration_thresholds(spark, large_dir):
    rows = models.follow_up_risk_model(spark, large_dir).collect()
    calls = (
        create_duckdb_connection(large_dir)
        .sql(CALL_OVERVIEW)
        .select("file_name")
        .fetchall()
    )
    assert_rows([row[:1] for row in rows], calls)
    labels = column(large_dir, "call_reviews", "file_name", "needed_follow_up")
    positive_risks, negative_risks = (
        np.array(
            [
                row.risk
                for row in rows
                if row.held_out and labels.get(row.file_name) is label
            ]
        )
        for label in (True, False)
    )
    assert np.mean(np.sign(positive_risks[:, None] - negative_risks) + 1) / 2 >= 0.68
    risks = np.concatenate([positive_risks, negative_risks])
    assert risks.mean() == pytest.approx(len(positive_risks) / len(risks), abs=0.08)


@pytest.mark.parametrize(("needed", "risk"), [(None, None), (False, 0.0), (True, 1.0)])
def test_follow_up_risk_with_zero_or_one_training_label(spark, workspace, needed, risk):
    actual = predict_follow_up_risk(
        create_df(spark, schemas.EMOTIONS, [(TRAINED,)]),
        create_df(spark, schemas.INSIGHTS, [(HELD_OUT,)]),
        create_df(spark, schemas.REVIEWS, [(TRAINED, None, needed)]),
        workspace.path("model"),
    )
    assert_rows(actual, [(TRAINED, False, risk), (HELD_OUT, True, risk)])


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir", "rough_dir", "large_dir"])
def test_voice_clusters(spark, request, folder):
    folder = request.getfixturevalue(folder)
    ids, clusters, distances = zip(
        *sorted(models.voice_clusters(spark, folder).collect())
    )
    valid_scores = create_duckdb_connection(folder).sql(
        f"""SELECT score_id, embedding, emotion_label FROM ({DECODED_SCORES})
        WHERE len(embedding) = 16 AND len([x FOR x IN embedding IF isfinite(x)]) = 16 ORDER BY 1"""
    )
    expected_ids, points, labels = map(np.array, zip(*valid_scores.fetchall()))
    assert list(ids) == list(expected_ids)
    assert set(clusters) == set(range(8))

    clusters = np.array(clusters)
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), clusters]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.97
    points_by_label = [points[labels == label] for label in set(labels)]
    assert np.sum(np.square(distances)) <= 1.05 * sum(
        len(x) * x.var(0).sum() for x in points_by_label
    )


@pytest.mark.parametrize("n_distinct", [0, 1, 8, 9])
def test_clustering_with_few_distinct_embeddings(spark, n_distinct):
    values = list(range(n_distinct)) + [0] * 50 * n_distinct
    rows = cluster_voice_embeddings(
        create_scores_df(spark, *[{"embedding": [x] * 16} for x in values])
    ).collect()
    assert len(rows) == len(values)
    assert {row.cluster_index for row in rows} == set(range(min(n_distinct, 8)))


def test_discovered_topics_align_with_reviewed_topics(spark, large_dir):
    labels = column(large_dir, "call_reviews", "file_name", "reviewed_topic")
    topic_label_counts = defaultdict(Counter)
    for name, _, keywords in models.topic_discovery(spark, large_dir).collect():
        if labels.get(name):
            topic_label_counts[keywords][labels[name]] += 1
    n_majority = sum(max(counts.values()) for counts in topic_label_counts.values())
    assert (
        n_majority / sum(counts.total() for counts in topic_label_counts.values())
        >= 0.7
    )
    assert all(
        len(keywords.split()) == 2 for keywords in topic_label_counts if keywords
    )


def test_topic_discovery_finds_both_frequent_and_rare_topics(spark):
    issues = ["my rx refill"] * 400 + ["my lab results"] * 597 + ["my lost denture"] * 3
    rows = [(str(call_id), "RIGHT", issue) for call_id, issue in enumerate(issues)]
    actual = discover_topics(create_df(spark, schemas.SEGMENTS, rows), n_topics=3)
    expected = [("refill rx", 400), ("lab results", 597), ("denture lost", 3)]
    assert_rows(actual.groupBy("keywords").count(), expected)


def test_topic_discovery_returns_nulls_for_insufficient_text(spark):
    segments = create_df(
        spark, schemas.SEGMENTS, [("a", "LEFT", "hello"), ("b", "LEFT"), (None,)]
    )
    assert_rows(discover_topics(segments), [("a", None, None), ("b", None, None)])


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir", "rough_dir"])
def test_fitted_temperature_minimizes_log_loss(spark, request, folder):
    folder = request.getfixturevalue(folder)
    labelled_scores = create_duckdb_connection(folder).sql(
        f"""SELECT logits, list_position({sound.LABELS}, reviewed_label) - 1 AS heard
        FROM ({DECODED_SCORES}) WHERE NOT failed AND len(logits) = 8 AND heard IS NOT NULL"""
    )
    logits, label_indices = map(np.array, zip(*labelled_scores.fetchall()))

    def loss(temperature):
        z = (logits - logits.max(axis=1, keepdims=True)) / temperature
        return np.mean(
            np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), label_indices]
        )

    (fit,) = models.temperature_fit(spark, folder).collect()
    best = fit.temperature
    assert_rows([fit], [(len(logits), best, loss(best), loss(1.5))])
    candidates = np.clip(
        [*np.geomspace(0.1, 10, 50), best * (1 - 1e-6), best * (1 + 1e-6)], 0.1, 10
    )
    assert loss(best) <= min(map(loss, candidates))


@pytest.mark.parametrize(
    ("first_logit", "heard", "temperature"),
    [
        (0.0, "calm", 1.5),
        (1.0, "angry", 0.1),
        (5000.0, "calm", 10.0),
        (1.0, None, None),
    ],
)
def test_fit_temperature_edge_cases(spark, first_logit, heard, temperature):
    scores = create_scores_df(
        spark, {"logits": [first_logit] + [0.0] * 7, "reviewed_label": heard}
    )
    assert fit_temperature(scores).first().temperature == temperature


def test_approx_length_quantiles_are_within_rank_tolerance(spark, rough_dir):
    lengths = create_duckdb_connection(rough_dir).sql(
        """SELECT party, list(length ORDER BY length) FROM (
            SELECT end_sec - start_sec AS length, unnest(['all', CASE upper(speaker)
                WHEN 'LEFT' THEN 'provider' WHEN 'RIGHT' THEN 'patient' ELSE 'other' END]) AS party
            FROM audio_segments WHERE isfinite(start_sec) AND isfinite(end_sec) AND length > 0
        ) GROUP BY party"""
    )
    lengths = dict(lengths.fetchall())
    rows = reports.segment_length_quantiles_approx(spark, rough_dir).collect()
    assert_rows(
        [row[:2] for row in rows], [(party, len(x)) for party, x in lengths.items()]
    )
    for party, n, *estimates in rows:
        for quantile, estimate in zip([0.05, 0.5, 0.95, 0.99], estimates):
            allowed = lengths[party][
                int((quantile - 0.005) * n) - 1 : int((quantile + 0.005) * n) + 1
            ]
            assert estimate in allowed


def test_approx_distinct_call_counts_are_within_tolerance(spark, large_dir):
    exact = create_duckdb_connection(large_dir).sql(
        f"""SELECT emotion_label, week_start, count(*), count(DISTINCT audio_filename)
        FROM ({EMOTIONS_BY_WEEK}) WHERE {IS_SCORED} AND audio_filename IS NOT NULL
        GROUP BY emotion_label, ROLLUP (week_start)"""
    )
    exact = {row[:3]: row[3] for row in exact.fetchall()}
    rows = models.weekly_emotion_calls_approx(spark, large_dir).collect()
    assert {row[:3]: row[3] for row in rows} == pytest.approx(exact, rel=0.05, abs=2)
