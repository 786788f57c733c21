"""Configuration for the audio and text pipelines."""

from dataclasses import dataclass

from callsight.functions.answers import ParseRule
from callsight.functions.emotion import TEMPERATURE
from callsight.functions.signal import Resampler, resample_linear
from callsight.functions.text import INSTRUCTION
from callsight.sources.wav import Decoder, parse_pcm16


@dataclass(frozen=True)
class AudioSettings:
    """Settings for audio decoding, segment filtering and logit scaling.

    Length limits are inclusive, in samples at 16 kHz. ``min_rms`` applies to samples divided by
    ``full_scale``: 1 keeps the raw integer scale, 32768 makes it a fraction of 16-bit full scale.
    ``max_text`` truncates the text stored with each emotion; by default nothing is truncated.
    """

    min_samples: int = 16_000
    max_samples: int = 120_000
    min_rms: float = 0.001
    full_scale: float = 1.0
    temperature: float = TEMPERATURE
    decode: Decoder = parse_pcm16
    resample: Resampler = resample_linear
    max_text: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.min_samples <= self.max_samples:
            raise ValueError("min_samples must be positive and at most max_samples")
        if self.full_scale <= 0 or self.temperature <= 0:
            raise ValueError("full_scale and temperature must be positive")

    @property
    def raw_min_rms(self) -> float:
        """The minimum RMS threshold on the raw integer scale."""
        return self.min_rms * self.full_scale


@dataclass(frozen=True)
class TextSettings:
    """Settings for prompting the text model and parsing its responses.

    ``max_text`` truncates each segment's text; by default nothing is truncated. ``concurrency``
    is the number of in-flight prompts per task, which is worth raising for a hosted model.
    """

    instruction: str = INSTRUCTION
    max_text: int | None = None
    parse_rule: ParseRule = ParseRule.TOLERANT
    concurrency: int = 1

    def __post_init__(self) -> None:
        if self.concurrency <= 0:
            raise ValueError("concurrency must be positive")


DEFAULT_AUDIO = AudioSettings()
DEFAULT_TEXT = TextSettings()
