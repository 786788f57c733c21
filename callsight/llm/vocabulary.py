"""Readers for the vocabulary files of public tokenizers."""

import base64
import os
from pathlib import Path

BYTE_PAIR_RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64 token and its rank per line.

    ``path`` defaults to ``BYTE_PAIR_RANKS_FILE`` in the directory given by ``TOKENIZER_DIR``.
    Only the driver reads the file; the tokens are serialized to the executors with the tasks.
    """
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], BYTE_PAIR_RANKS_FILE)
    )
    lines = (line.rpartition(b" ") for line in file.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}
