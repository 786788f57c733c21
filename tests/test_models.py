"""Tests for model adapters, response parsing and logit decoding. All responses are synthetic."""

import io
import json
import os
import sys
import urllib.error
import urllib.request
import uuid
from dataclasses import replace
from math import inf, nan
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from callsight import schemas
from callsight.functions.answers import ParseRule
from callsight.functions.emotion import decode_emotion, softmax_probabilities
from callsight.functions.text import TRANSCRIPT_SUFFIX, TRANSCRIPT_PREFIX, INSTRUCTION
from callsight.functions.answers import ANSWER_KEYS
from callsight.models.acoustic import OnnxEmotionModel, TransformersEmotionModel
from callsight.models.chat import ChatEndpointModel, bearer_token_auth
from callsight.models.keywords import KeywordModel
from callsight.models.loading import ModelUnavailable
from callsight.operators.asking import query_model
from callsight.operators.insights import parse_answers
from callsight.operators.segments import score_segments
from tests import sound
from tests.support import assert_rows, create_df

# Each case is (response, billing value with FIRST_PAIR, billing value with TOLERANT).
RESPONSE_PARSING_CASES = [
    ('{"billing": " Yes "}', " Yes ", " Yes "),
    ('Sure: {"billing": true} and {"billing": false}', "true", "true"),
    ('{"billing": [1, "a b"]}', '[1,"a b"]', '[1,"a b"]'),
    ('{"billing": "caf\\u00e9\\n"}', "café\n", "café\n"),
    ('```json\n{\n"billing": 0\n}\n```', None, "0"),
    ('{"billing": {"line": 3}}', None, '{"line":3}'),
    ('{"billing": "a}b"}', None, "a}b"),
    ('{"billing": "a b"}', None, "a b"),
    ('{ unclosed\n{"billing": "x"}', "x", None),
    ('{braces} {"billing": "x"}', None, None),
    ('{"billing": null}', None, None),
    ('{"Billing": "x"}', None, None),
    ('{"billing": "x",}', None, None),
    ("{'billing': 'x'}", None, None),
    ('{"billing": "x", "other": NaN}', None, None),
    ('{"billing": "x", "other": "cut', None, None),
    ("", None, None),
    (None, None, None),
]

INVALID_LOGITS = [None, [], [1.0, None], [nan, 1.0], [inf], [0.0, -inf]]
LOGIT_CASES = [
    ([0.0] * 8, "angry", 0.12, False),
    ([5000.0, 5000.0] + [-5000.0] * 6, "angry", 0.5, False),
    ([0.0] * 7 + [3.0], "surprised", 0.51, False),
    ([0.0] * 8 + [90.0], "neutral", 1.0, False),
    *[(logits, "neutral", 0.0, True) for logits in INVALID_LOGITS],
]


@pytest.mark.parametrize(
    ("rule", "column"), [(ParseRule.FIRST_PAIR, 1), (ParseRule.TOLERANT, 2)]
)
def test_parse_rules(spark, rule, column):
    responses = spark.createDataFrame(
        [case[:1] for case in RESPONSE_PARSING_CASES], "answer string"
    )
    actual = parse_answers(responses, "answer", rule).select(
        "answer", "billing_mentioned"
    )
    assert_rows(actual, [(case[0], case[column]) for case in RESPONSE_PARSING_CASES])


def test_decode_emotion_returns_label_or_fallback(spark):
    df = spark.createDataFrame(
        [(i, c[0]) for i, c in enumerate(LOGIT_CASES)], "i int, z array<float>"
    )
    actual = df.withColumns(decode_emotion(F.col("z"))).drop("z")
    assert_rows(actual, [(i, *case[1:]) for i, case in enumerate(LOGIT_CASES)])


def test_softmax_probabilities_match_reference(spark):
    logits = [1000.0, 998.5, -1000.0]
    (actual,) = spark.range(1).select(softmax_probabilities(F.lit(logits))).first()
    assert actual == pytest.approx(sound.softmax(logits))


def test_keyword_model_reads_transcript_and_ignores_instruction():
    cues = {"insurance": ("billing", "true"), "awful": ("sentiment", "negative")}
    model = KeywordModel({**cues, "odd": ("topic", '{"é"}')})
    transcript = f"right: odd{TRANSCRIPT_PREFIX}awful\nLeft: AWFUL{TRANSCRIPT_SUFFIX}"
    response = model.load()(
        INSTRUCTION + TRANSCRIPT_PREFIX + transcript + TRANSCRIPT_SUFFIX
    )
    assert response.count("}") == 1
    expected = ["negative", "negative", "neutral", '{"é"}', "unknown", "false"]
    assert list(json.loads(response).values()) == expected


@pytest.fixture
def endpoint(monkeypatch):
    """Return a factory that mocks a sequence of HTTP statuses and returns (model, recorded requests)."""

    def mock_endpoint(*statuses):
        requests = []

        def urlopen(request, timeout):
            requests.append(request)
            if (status := statuses[len(requests) - 1]) != 200:
                raise urllib.error.HTTPError(
                    request.full_url, status, "refused", {}, None
                )
            return io.StringIO(
                json.dumps({"choices": [{"message": {"content": "an answer"}}]})
            )

        monkeypatch.setattr(urllib.request, "urlopen", urlopen)
        # Dummy URL and credential for testing.
        url = "https://example.invalid/chat"
        headers = {"Authorization": "Bearer made-up"}
        return (
            ChatEndpointModel(url, "m", headers.copy, attempts=3, first_pause_sec=0),
            requests,
        )

    return mock_endpoint


def test_retries_transient_http_errors(endpoint):
    model, requests = endpoint(429, 503, 200)
    assert model("a prompt") == "an answer"
    assert json.loads(requests[-1].data)["messages"] == [
        {"role": "user", "content": "a prompt"}
    ]
    assert requests[-1].get_header("Authorization") == "Bearer made-up"


@pytest.mark.parametrize("structured_output", [True, False])
def test_request_includes_expected_response_keys(endpoint, structured_output):
    model, requests = endpoint(200)
    replace(model, structured_output=structured_output)("a prompt")
    assert all(key.encode() in requests[0].data for key in ANSWER_KEYS.values())


def test_model_is_loaded_once_per_python_worker(spark):
    class LoadTrackingModel:
        def load(self):
            load_id = f"{os.getpid()} {uuid.uuid4()}"
            return lambda prompt: load_id

    prompts = spark.range(0, 32, 1, 32).selectExpr("string(id) AS prompt")
    model = LoadTrackingModel()
    load_ids = {
        row.raw_llm_response
        for _ in range(2)
        for row in query_model(prompts, model).collect()
    }
    assert len(load_ids) == len({load_id.split()[0] for load_id in load_ids}) < 64


@pytest.mark.parametrize(
    ("statuses", "error"),
    [
        ([413], urllib.error.HTTPError),
        ([401], ModelUnavailable),
        ([503] * 3, ModelUnavailable),
    ],
)
def test_rejected_prompt_and_unavailable_endpoint_raise_different_errors(
    endpoint, statuses, error
):
    model, requests = endpoint(*statuses)
    with pytest.raises(error):
        model("a prompt")
    assert len(requests) == len(statuses)


def test_bearer_token_is_read_lazily_and_raises_if_missing(tmp_path):
    get_headers = bearer_token_auth(str(tmp_path / "token"))
    with pytest.raises(ModelUnavailable):
        get_headers()
    # Dummy token for testing.
    (tmp_path / "token").write_text("made-up\n")
    assert get_headers() == {"Authorization": "Bearer made-up"}


def test_transformers_model_uses_its_feature_extractor(monkeypatch):
    model = TransformersEmotionModel("a folder")
    monkeypatch.setitem(sys.modules, "transformers", None)
    with pytest.raises(RuntimeError, match="needs the package transformers"):
        model.load()

    mock_package = MagicMock()
    monkeypatch.setitem(sys.modules, "transformers", mock_package)
    extractor = mock_package.AutoFeatureExtractor.from_pretrained()
    extractor().to.return_value = {"input_values": "features"}
    network = (
        mock_package.AutoModelForAudioClassification.from_pretrained()
        .requires_grad_()
        .to()
    )
    network().logits[0].tolist.return_value = [0.5, 2.0]
    assert model.load()("a clip") == [0.5, 2.0]
    extractor.assert_called_with("a clip", sampling_rate=16000, return_tensors="pt")
    network.assert_called_with(input_values="features")


def build_onnx_reduce_max_model():
    """Return the protobuf bytes of a one-node ONNX model: ReduceMax over a [1, samples] float tensor."""

    def encode_field(number, *parts):
        body = b"".join(parts)
        return bytes([number << 3 | 2, len(body)]) + body

    def encode_float_tensor(name):
        return encode_field(1, name) + encode_field(2, encode_field(1, b"\x08\x01"))

    node = encode_field(
        1, encode_field(1, b"x"), encode_field(2, b"y"), encode_field(4, b"ReduceMax")
    )
    io_fields = encode_field(11, encode_float_tensor(b"x")), encode_field(
        12, encode_float_tensor(b"y")
    )
    return (
        b"\x08\x08"
        + encode_field(7, node, encode_field(2, b"g"), *io_fields)
        + encode_field(8, b"\x10\x0d")
    )


def test_onnx_model_receives_standardized_clips(spark, tmp_path):
    (tmp_path / "model.onnx").write_bytes(build_onnx_reduce_max_model())
    frames = sound.generate_noise(2)
    scored = score_segments(
        create_df(spark, schemas.SEGMENTS, [("a", "LEFT", "", 0.0, 2.0)]),
        create_df(
            spark,
            schemas.RECORDINGS,
            [{"file_name": "a", "audio_bytes": sound.wav(frames)}],
        ),
        OnnxEmotionModel(str(tmp_path / "model.onnx")),
    )
    expected = (frames.max() - frames.mean()) / frames.std()
    assert scored.first().logits == pytest.approx([expected], rel=1e-5)
