"""Test the token-counting automaton against naive greedy longest-match tokenization."""

from hypothesis import given, settings
from hypothesis import strategies as st

from callsight.llm.token_counts import UNKNOWN, PieceAutomaton, count_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, documents, split_words
from tests.support import assert_rows

VOCABULARY_STRATEGY = st.sets(st.text("abc", max_size=4).map(str.encode), max_size=12)


def count_greedy_tokens(word, initial_pieces, continuation_pieces):
    count, pieces = 0, initial_pieces
    while word:
        min_size = 1 if count else 0
        sizes = range(min(len(word), 130), min_size - 1, -1)
        size = next((size for size in sizes if word[:size] in pieces), None)
        if size is None:
            return UNKNOWN
        word, count, pieces = word[size:], count + 1, continuation_pieces
    return count


@settings(deadline=None, database=None, max_examples=400)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.text("abc", max_size=12).map(str.encode),
)
def test_automaton_matches_greedy_count_for_any_vocabulary(
    initial_pieces, continuation_pieces, word
):
    actual = PieceAutomaton.build(initial_pieces, continuation_pieces).count(word)
    assert actual == count_greedy_tokens(word, initial_pieces, continuation_pieces)


def test_counts_tokens_in_sample_and_edge_case_rows(spark, ranks, sample_rows):
    rows = sample_rows[:200] + EDGE_CASE_ROWS
    initial_pieces = {t[1:] for t in ranks if t.startswith(b" ")}
    expected = [
        (
            doc_id,
            len(words),
            sum(
                count_greedy_tokens(word.encode(), initial_pieces, ranks)
                for word in words
            ),
            0,
        )
        for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows)
    ]
    automaton = PieceAutomaton.from_spaced_pieces(ranks)
    assert_rows(count_tokens(documents(spark, rows), automaton), expected)


def test_out_of_vocabulary_word_counts_as_one_token(spark):
    automaton = PieceAutomaton.from_word_pieces(
        ["un", "##aff", "##able", "##a", "unaffx"]
    )
    result_df = count_tokens(
        documents(spark, [(1, " unaffable able unaffab ")]), automaton
    )
    assert_rows(result_df, [(1, 3, 5, 2)])
    assert count_tokens(documents(spark, []), automaton).collect() == []
