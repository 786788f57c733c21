"""Tests for the insight job and insight table maintenance. All test data is synthetic."""

import json
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from callsight import schemas
from callsight.models.keywords import KeywordModel
from callsight.models.loading import ModelUnavailable
from callsight.models.text import ExpressionModel
from callsight.plans import insight_upkeep
from callsight.plans.insight_job import InsightRun, merge_registry, run_insight_job
from callsight.plans.intake import validate_segments
from callsight.queries.insight_jobs_sql import UNANSWERED_PROMPTS
from callsight.queries.text import hosted_model_requests
from callsight.settings import TextSettings
from callsight.sources.inputs import Dataset, SchemaMismatchError
from tests.support import (
    assert_rows,
    create_duckdb_connection,
    crash_on_first_attempt,
    get_file_mtimes,
    create_df,
)

MODEL = KeywordModel({"refill": ("topic", "refill"), "copay": ("billing", "true")})
MONDAY = datetime(2025, 1, 6, 9)
TUESDAY = datetime(2025, 1, 7, 9)


@pytest.fixture
def segments(spark):
    calls = [
        ("a", "RIGHT", "refill"),
        ("b", "LEFT", "copay"),
        ("c",),
        (None, "LEFT", "hello"),
    ]
    return create_df(spark, schemas.SEGMENTS, calls)


@pytest.fixture
def registry(spark):
    rows = [
        ("a", MONDAY, "p1"),
        ("b", MONDAY, "p1"),
        ("b", TUESDAY, "p1"),
        ("x", MONDAY),
        ("x",),
    ]
    return create_df(spark, schemas.REGISTRY, rows)


@pytest.fixture
def target(workspace):
    return workspace.table("insights")


@pytest.fixture
def run(spark, segments, registry, target):
    return partial(run_insight_job, spark, segments, registry, target.name)


def read_topics(target):
    return target.read().select("file_name", "call_topic")


def test_runs_with_max_files_process_each_pending_call_once(spark, run, target):
    request_count = spark.sparkContext.accumulator(0)

    def model(prompt):
        request_count.add(1)
        return MODEL.load()(prompt)

    assert [run(model, max_files=2).calls_analysed for _ in range(3)] == [2, 1, 0]
    assert request_count.value == 3
    assert target.read().schema == schemas.INSIGHTS
    assert_rows(
        target.read().select(
            "file_name", "billing_mentioned", "call_date", "provider_id"
        ),
        [
            ("a", "false", date(2025, 1, 6), "p1"),
            ("b", "true", None, None),
            ("c", "false", None, None),
        ],
    )


def test_append_to_legacy_schema_matches_columns_by_name(spark, run, target):
    target.append(
        spark.sql("SELECT 'old answer' AS raw_llm_response, 'a' AS file_name")
    )
    run(MODEL)
    actual = target.read().selectExpr(
        "file_name", "billing_mentioned", "left(raw_llm_response, 1)"
    )
    assert_rows(actual, [("a", None, "o"), ("b", "true", "{"), ("c", "false", "{")])


@pytest.mark.parametrize("concurrency", [1, 4])
def test_failed_calls_are_isolated_and_can_be_reprocessed(
    spark, segments, run, target, concurrency, caplog
):
    def model(prompt):
        if "refill" in prompt:
            raise TimeoutError
        return {"not": "text"} if "copay" in prompt else MODEL.load()(prompt)

    assert run(model, settings=TextSettings(concurrency=concurrency)).calls_failed == 2
    assert_rows(read_topics(target), [("a", None), ("b", None), ("c", "general")])
    assert "failed on 2 calls, for example with TimeoutError" in caplog.text
    batches = insight_upkeep.plan_reprocessing(segments, target.read(), 1)
    first_batch = batches.filter("batch_index = 0")
    insight_upkeep.reprocess_calls(
        spark, segments, target.name, MODEL, calls=first_batch
    )
    assert_rows(read_topics(target), [("a", "refill"), ("b", None), ("c", "general")])


def test_model_input_is_truncated_to_max_text(run, target):
    run(MODEL, settings=TextSettings(max_text=len("copay")))
    actual = target.read().select("file_name", "call_topic", "billing_mentioned")
    assert_rows(
        actual,
        [(name, "general", "true" if name == "b" else "false") for name in "abc"],
    )


def test_unavailable_model_fails_job_without_writing_rows(run, target):
    def model(prompt):
        raise ModelUnavailable("no credential")

    with pytest.raises(PythonException, match="no credential"):
        run(model)
    assert target.read().isEmpty()


@pytest.mark.parametrize(
    "broken", [lambda prompt: 1 / 0, lambda prompt: '{"Call Topic": "t"}']
)
def test_table_is_unchanged_when_model_returns_no_valid_responses(
    spark, run, target, broken
):
    target.append(
        create_df(spark, schemas.INSIGHTS, [{"file_name": "a", "call_topic": "old"}])
    )
    with pytest.raises(ModelUnavailable, match="answers nothing"):
        run(broken, clear=True)
    assert_rows(read_topics(target), [("a", "old")])


def test_failed_single_call_batch_does_not_abort_run(workspace, run, target):
    def model(prompt):
        assert "copay" not in prompt
        return '{"call_topic": "t"}'

    assert run(model, files_per_save=1, max_saves=2) == InsightRun(
        2, calls_failed=1, saves=2
    )
    assert run(model, files_per_save=1) == InsightRun(1, calls_failed=0, saves=1)
    assert_rows(read_topics(target), [("a", "t"), ("b", None), ("c", "t")])
    mtimes_before = get_file_mtimes(workspace)
    assert run(model) == InsightRun(0, calls_failed=0, saves=0)
    assert get_file_mtimes(workspace) == mtimes_before


@pytest.mark.parametrize("folder", ["rough_dir", "empty_dir"])
def test_pending_calls_are_exported_with_prompt_and_required_keys(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    rows = hosted_model_requests(spark, folder).collect()
    assert_rows(
        [row[:2] for row in rows],
        create_duckdb_connection(folder).sql(UNANSWERED_PROMPTS).fetchall(),
    )
    sentiment_keys = "overall_sentiment,provider_sentiment,patient_sentiment"
    expected_keys = f"{sentiment_keys},call_topic,issue_resolved,billing"
    for name, prompt, required_keys, request_json in rows:
        payload = json.loads(request_json)
        schema = payload["body"]["response_format"]["json_schema"]["schema"]
        assert (payload["custom_id"], payload["body"]["messages"][0]["content"]) == (
            name,
            prompt,
        )
        assert required_keys == ",".join(schema["properties"]) == expected_keys
        assert (
            "one or two keywords" in schema["properties"]["call_topic"]["description"]
        )


def test_worker_crashes_do_not_drop_or_duplicate_calls(run, target):
    assert (
        run(crash_on_first_attempt(lambda prompt: '{"call_topic": "t"}')).calls_analysed
        == 3
    )
    assert_rows(read_topics(target), [(name, "t") for name in "abc"])


def test_expression_model_is_evaluated_once_per_call(spark, run, target):
    request_count = spark.sparkContext.accumulator(0)

    @F.udf
    def model_udf(prompt):
        request_count.add(1)
        return '{\n"call_topic": "%s"}' % prompt[:3]

    run(
        ExpressionModel(model_udf),
        settings=TextSettings(instruction="Say"),
        only_pending=False,
    )
    assert_rows(read_topics(target), [(name, "Say") for name in ("a", "b", "c", None)])
    assert request_count.value == 4


def test_registry_merge_records_conflicts_for_matched_files(
    spark, workspace, registry, target
):
    target.append(create_df(spark, schemas.INSIGHTS, [("a",), ("b",)]))
    conflicts = workspace.table("conflicts")
    merge_registry(spark, registry, target.name, conflicts.name)
    assert_rows(conflicts.read(), [("b", 2, MONDAY.date(), "p1", TUESDAY.date(), "p1")])


def test_invalid_responses_are_quarantined_once_with_reason(spark, workspace, target):
    valid_json = '{"call_topic": "t"}'
    cases = [
        ("a", valid_json),
        (None, valid_json),
        ("a", ""),
        ("a", "{oops}"),
        ("a", "{}"),
    ]
    rows = [(i, name, None, text) for i, (name, text) in enumerate(cases)]
    responses = create_df(spark, schemas.RESPONSES, rows * 2)
    quarantine = workspace.table("quarantine")
    for _ in range(2):
        insight_upkeep.load_responses(spark, responses, target.name, quarantine.name)
    assert_rows(read_topics(target), [("a", "t")])
    reasons = ["no file name", "no answer", "no valid JSON object", "no insight field"]
    assert_rows(
        quarantine.read().select("response_id", "reason"), enumerate(reasons, 1)
    )


@pytest.mark.parametrize(
    "upkeep",
    [
        insight_upkeep.upgrade_billing,
        insight_upkeep.deduplicate_insights,
        insight_upkeep.repair_insights,
    ],
)
def test_table_maintenance_is_idempotent(spark, tiny_dir, target, upkeep):
    history = Dataset(spark, tiny_dir).insight_history()
    target.append(history)
    upkeep(spark, target.name)
    first_run_rows = target.read().collect()
    upkeep(spark, target.name)
    assert set(first_run_rows) != set(history.collect())
    assert_rows(target.read(), first_run_rows)


def test_validation_accounts_for_every_row(spark, workspace, rough_dir):
    segments = Dataset(spark, rough_dir).transcript_segments()
    accepted = workspace.table("accepted").name
    quarantine = workspace.table("quarantine").name
    n_accepted, n_rejected = validate_segments(spark, segments, accepted, quarantine)
    assert n_accepted + n_rejected == segments.count()
    assert validate_segments(spark, accepted, accepted, quarantine) == (n_accepted, 0)
    with pytest.raises(SchemaMismatchError, match="speaker is missing"):
        validate_segments(spark, segments.drop("speaker"), accepted, quarantine)
