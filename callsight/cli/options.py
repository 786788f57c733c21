"""Shared CLI option groups, and helpers that build models and settings from them."""

import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from callsight.functions.answers import ParseRule
from callsight.functions.signal import resample_bandlimited, resample_linear
from callsight.models.acoustic import (
    AcousticModel,
    LinearEmotionModel,
    OnnxEmotionModel,
    TransformersEmotionModel,
)
from callsight.models.chat import ChatEndpointModel, bearer_token_auth
from callsight.models.keywords import KeywordModel
from callsight.models.text import TextModel
from callsight.settings import DEFAULT_AUDIO, DEFAULT_TEXT, AudioSettings, TextSettings
from callsight.sources.codecs import decode_any
from callsight.sources.wav import parse_pcm16


def tables(*names: str) -> Callable[[ArgumentParser], None]:
    """Return a function that adds a required table option for each name."""

    def add_table_options(parser: ArgumentParser) -> None:
        for name in names:
            parser.add_argument(f"--{name}", required=True, metavar="TABLE")

    return add_table_options


def audio_side(parser: ArgumentParser) -> None:
    """Add the input, target, model and settings options shared by audio scoring jobs."""
    tables("audio-segments", "emotion-table")(parser)
    parser.add_argument("--audio-folder", required=True, metavar="URI")
    model_group = parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument(
        "--weights-table", metavar="TABLE", help="weights of the linear model"
    )
    for flag, model_factory, metavar in [
        ("--onnx-model", OnnxEmotionModel, "URI"),
        ("--transformers-model", TransformersEmotionModel, "FOLDER"),
        ("--acoustic-model", pkgutil.resolve_name, "MODULE:NAME"),
    ]:
        model_group.add_argument(
            flag, dest="acoustic_model", type=model_factory, metavar=metavar
        )
    parser.add_argument("--min-samples", type=int, default=DEFAULT_AUDIO.min_samples)
    parser.add_argument("--max-samples", type=int, default=DEFAULT_AUDIO.max_samples)
    parser.add_argument("--min-rms", type=float, default=DEFAULT_AUDIO.min_rms)
    parser.add_argument("--full-scale", type=float, default=DEFAULT_AUDIO.full_scale)
    parser.add_argument("--temperature", type=float, default=DEFAULT_AUDIO.temperature)
    parser.add_argument(
        "--max-stored-text", type=int, help="cut the text stored with an emotion"
    )
    parser.add_argument(
        "--any-codec", action="store_true", help="decode more than 16-bit PCM"
    )
    parser.add_argument(
        "--bandlimited", action="store_true", help="resample through a low-pass"
    )


def acoustic_model(spark: SparkSession, options: Namespace) -> AcousticModel:
    """Return the acoustic model selected by the ``audio_side`` options."""
    if options.weights_table:
        return LinearEmotionModel.from_table(spark.table(options.weights_table))
    return options.acoustic_model


def build_audio_settings(options: Namespace) -> AudioSettings:
    """Build audio settings from the ``audio_side`` options."""
    return AudioSettings(
        min_samples=options.min_samples,
        max_samples=options.max_samples,
        min_rms=options.min_rms,
        full_scale=options.full_scale,
        temperature=options.temperature,
        decode=decode_any if options.any_codec else parse_pcm16,
        resample=resample_bandlimited if options.bandlimited else resample_linear,
        max_text=options.max_stored_text,
    )


def text_side(parser: ArgumentParser) -> None:
    """Add the input, target, model and settings options shared by text model jobs."""
    tables("transcript-segments", "insight-table")(parser)
    model_group = parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument(
        "--cue-words-table", metavar="TABLE", help="words of the keyword model"
    )
    model_group.add_argument(
        "--chat-model", nargs=2, metavar=("URL", "NAME"), help="a hosted model"
    )
    model_group.add_argument(
        "--text-model", type=pkgutil.resolve_name, metavar="MODULE:NAME"
    )
    parser.add_argument(
        "--token-file", metavar="PATH", help="on executors, for the hosted model"
    )
    parser.add_argument("--instruction", default=DEFAULT_TEXT.instruction)
    parser.add_argument(
        "--max-text", type=int, help="cut each segment to this many characters"
    )
    parser.add_argument("--concurrency", type=int, default=DEFAULT_TEXT.concurrency)
    parser.add_argument(
        "--first-pair", action="store_true", help="read one-line objects only"
    )


def text_model(spark: SparkSession, options: Namespace) -> TextModel:
    """Return the text model selected by the ``text_side`` options."""
    if options.cue_words_table:
        return KeywordModel.from_table(spark.table(options.cue_words_table))
    if options.chat_model:
        headers_factory = (
            bearer_token_auth(options.token_file) if options.token_file else dict
        )
        return ChatEndpointModel(*options.chat_model, headers_factory)
    return options.text_model


def build_text_settings(options: Namespace) -> TextSettings:
    """Build text settings from the ``text_side`` options."""
    return TextSettings(
        instruction=options.instruction,
        max_text=options.max_text,
        parse_rule=ParseRule.FIRST_PAIR if options.first_pair else ParseRule.TOLERANT,
        concurrency=options.concurrency,
    )
