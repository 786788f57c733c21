"""Parse the RIFF/WAVE container to locate a file's sample data and identify its encoding."""

import struct
from collections.abc import Callable
from typing import NamedTuple

# Format tags from the WAVE specification.
PCM = 1
FLOAT = 3
A_LAW = 6
MU_LAW = 7
EXTENSIBLE = 0xFFFE

_CHUNK_HEADER = "<4sI"
_FORMAT_CHUNK = "<HHiIHH"


class UndecodableAudio(ValueError):
    """Raised when bytes cannot be decoded as audio; the message gives the reason."""


class Wave(NamedTuple):
    """A parsed WAVE file. ``encoding`` is the format tag, or an extensible file's subformat."""

    format_tag: int
    encoding: int
    n_channels: int
    sample_rate: int
    bits: int
    data: memoryview

    @property
    def n_frames(self) -> int:
        """The number of complete frames, where a frame is one sample per channel."""
        return len(self.data) * 8 // (self.n_channels * self.bits)


# Decodes a file's bytes to 16-bit PCM, or raises ``UndecodableAudio``.
Decoder = Callable[[memoryview], Wave]


def parse_wave(content: memoryview) -> Wave:
    """Parse the header of a mono or stereo file in any encoding, without copying its samples."""
    if content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        raise UndecodableAudio("not a RIFF/WAVE file" if len(content) else "empty file")
    header = _chunk(content, b"fmt ")
    if len(header) < struct.calcsize(_FORMAT_CHUNK):
        raise UndecodableAudio("fmt chunk is too short")
    tag, n_channels, sample_rate, _, _, bits = struct.unpack_from(_FORMAT_CHUNK, header)
    if n_channels not in (1, 2):
        raise UndecodableAudio(f"{n_channels} channels")
    if sample_rate <= 0:
        raise UndecodableAudio("sample rate is not positive")
    encoding = int.from_bytes(header[24:26], "little") if tag == EXTENSIBLE else tag
    return Wave(tag, encoding, n_channels, sample_rate, bits, _chunk(content, b"data"))


def parse_pcm16(content: memoryview) -> Wave:
    """Like ``parse_wave``, but accept only 16-bit PCM, the encoding the audio job requires."""
    wave = parse_wave(content)
    if (wave.format_tag, wave.bits) != (PCM, 16):
        raise UndecodableAudio(
            f"format tag {wave.format_tag} with {wave.bits} bits per sample"
        )
    return wave


def _chunk(content: memoryview, target_id: bytes) -> memoryview:
    offset = 12
    while offset + 8 <= len(content):
        chunk_id, size = struct.unpack_from(_CHUNK_HEADER, content, offset)
        offset += 8
        if chunk_id == target_id:
            if offset + size > len(content):
                raise UndecodableAudio(f"{target_id.decode().strip()} chunk is cut off")
            return content[offset : offset + size]
        offset += size + size % 2
    raise UndecodableAudio(f"no {target_id.decode().strip()} chunk")
