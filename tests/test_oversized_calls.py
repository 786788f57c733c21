"""Tests that a call of any size gets one response from its full transcript. Calls are synthetic."""

import re

import pytest

from callsight.functions.text import TRANSCRIPT_SUFFIX, TRANSCRIPT_PREFIX
from callsight.models.keywords import KeywordModel
from callsight.operators.asking import analyze_calls
from callsight.operators.groups import HOT_KEY_ROWS_SETTING
from callsight.plans.insight_job import ANSWER_COLUMNS
from callsight.queries.text_sql import CALL_TRANSCRIPTS, KEYWORD_MODEL_ANSWERS
from callsight.session import session_settings
from callsight.sources.inputs import Dataset, read_segments
from tests.support import assert_rows, assert_same_table, create_duckdb_connection


@pytest.mark.parametrize(
    "limit", ["0", "10", "300"], ids=["all calls", "many calls", "few calls"]
)
def test_aggregated_keyword_votes_match_full_prompt_response(spark, rough_dir, limit):
    data = Dataset(spark, rough_dir)
    model = KeywordModel.from_table(data.cue_words())
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: limit}):
        actual = analyze_calls(data.transcript_segments(), model)
    expected = create_duckdb_connection(rough_dir).sql(
        f"""SELECT answers.*, n_lines FROM ({KEYWORD_MODEL_ANSWERS}) answers
        JOIN ({CALL_TRANSCRIPTS}) ON audio_filename IS NOT DISTINCT FROM file_name"""
    )
    assert_same_table(
        actual.select(*ANSWER_COLUMNS, "n_lines").toArrow(), expected.to_arrow_table()
    )


def test_oversized_transcript_is_sent_as_one_prompt_and_response_is_preserved(spark):
    request_count = spark.sparkContext.accumulator(0)

    def model(prompt):
        request_count.add(1)
        transcript = prompt.partition(TRANSCRIPT_PREFIX)[2].removesuffix(
            TRANSCRIPT_SUFFIX
        )
        in_order = transcript == "\n".join(f"LEFT: {n:054d}" for n in range(150_000))
        return f'Well: {{"call_topic": "{in_order}"}}'

    exprs = "'a' AS audio_filename", "'LEFT' AS speaker", "lpad(id, 54, '0') AS text"
    segments = read_segments(
        spark, spark.range(150_000).selectExpr(*exprs, "id start", "id end")
    )
    actual = analyze_calls(segments, model).select(
        "n_lines", "call_topic", "raw_llm_response"
    )
    assert_rows(actual, [(150_000, "True", 'Well: {"call_topic": "True"}')])
    assert request_count.value == 1


@pytest.mark.usefixtures("small_calls_are_hot")
@pytest.mark.parametrize(
    "model", [KeywordModel({"a": ("topic", "a")}), str], ids=["votes", "any"]
)
def test_text_column_is_scanned_only_twice_with_hot_keys(
    spark, tiny_dir, capsys, model
):
    analyze_calls(Dataset(spark, tiny_dir).transcript_segments(), model).explain()
    assert len(re.findall("ReadSchema: .*text:string", capsys.readouterr().out)) == 2
