"""Test that byte-pair encoding matches tiktoken and decodes back to the original text."""

import hashlib
import random
import string

import pytest
import tiktoken

from callsight.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, decode, encode
from callsight.llm.queries import byte_pair_digests
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_rows, read_table_rows


@pytest.fixture(scope="module")
def codec(ranks):
    return BytePairCodec.from_ranks(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_sample_digests_match_tiktoken(spark, tiny_dir, expected_ids):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(ids := expected_ids(text)),
            digest(" ".join(map(str, ids))),
            digest(text),
        )
        for doc_id, text in rows
    ]
    assert_rows(byte_pair_digests(spark, tiny_dir), expected)


def test_encodes_edge_cases_long_words_and_tied_pairs(spark, codec, expected_ids):
    rng = random.Random(0)
    mixed_chars = "aab's 'll\n\n  \t1٣é日\U0001f600\x1c\x85\xa0 ́.=-"
    texts = [
        "<|endoftext|> isn't special",
        "b" + "a" * 50_001,
        "".join(rng.choices(string.ascii_lowercase, k=200_000)),
        " " * 999 + "x",
        *("a" * length for length in (2, 3, 5, 127, 128, 129, 130)),
        *(
            "".join(rng.choices(alphabet, k=600))
            for alphabet in ("ab", "acgt", "=-*", "0123", "日本語")
        ),
        *("".join(rng.choices(mixed_chars, k=80)) for _ in range(100)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = encode(documents(spark, rows), codec, and_decode=True)
    assert_rows(
        result, [(d, expected_ids(text), (text or "").encode()) for d, text in rows]
    )


def test_decode_handles_null_and_unknown_ids(spark, codec, ranks):
    id_lists = [[ranks[b"\xc3"]], [], None, [0, 50_256], [0, None]]
    encoded = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id int, token_ids array<long>"
    )
    assert_rows(
        decode(encoded.coalesce(1), codec), enumerate([b"\xc3", b"", b"", None, None])
    )


def test_empty_input_returns_no_rows(spark, codec):
    assert decode(encode(documents(spark, []), codec), codec).collect() == []


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec.from_ranks({b"a": 0})
