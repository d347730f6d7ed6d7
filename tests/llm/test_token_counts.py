"""Test the automaton's token counts against greedy matching that restarts after each token."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from casetrail.llm.token_counts import WordPieceCounter, count_tokens
from tests.llm.support import EDGE_CASE_ROWS, make_documents
from tests.support import assert_same_rows

PIECES = st.sets(st.text("abc", min_size=1, max_size=5), max_size=25)


def count_tokens_greedily(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    token_count, vocab = 0, initial_pieces
    while word:
        match_length = next(
            (n for n in range(min(len(word), 16), 0, -1) if word[:n] in vocab), 0
        )
        if not match_length:
            return 0
        token_count, vocab, word = (
            token_count + 1,
            continuation_pieces,
            word[match_length:],
        )
    return token_count


@settings(deadline=None, database=None, max_examples=300)
@given(PIECES, PIECES, st.lists(st.text("abc", min_size=1, max_size=14)))
def test_failure_links_match_greedy_count(initial_pieces, continuation_pieces, words):
    initial_pieces, continuation_pieces = initial_pieces | {
        "a",
        "b",
    }, continuation_pieces | {"a", "c"}
    counter = WordPieceCounter(initial_pieces, continuation_pieces)
    assert [*map(counter.count, words)] == [
        count_tokens_greedily(w, initial_pieces, continuation_pieces) for w in words
    ]


def test_counts_from_vocabulary_file_match_tokenizers_library(tmp_path):
    (path := tmp_path / "vocab.txt").write_text(
        "[UNK]\na\nabcdx\n##b\n##c\n##cdy\n##dz\n"
    )
    counter = WordPieceCounter.from_vocabulary(path)
    model = WordPiece.from_file(str(path))
    for word in ("abcdz", "abcdx", "abcdy", "abcd", "b"):
        assert counter.count(word) == sum(
            token.value != "[UNK]" for token in model.tokenize(word)
        )


def test_count_tokens_handles_edge_cases(spark, piece_model):
    initial_pieces = {
        p.removeprefix(" ") for p in piece_model.ids if p[0] == " " or len(p) == 1
    }
    continuation_pieces = set(piece_model.ids)

    def reference_counts(text: str | None) -> tuple:
        words = regex.findall(
            r"(?V1)[[\p{L}\p{M}]--\p{Han}]+|\p{N}+|[^\s\x1c]", text or ""
        )
        token_counts = [
            count_tokens_greedily(word, initial_pieces, continuation_pieces)
            for word in words
        ]
        return (
            len(words),
            sum(token_counts) + token_counts.count(0),
            token_counts.count(0),
        )

    counter = WordPieceCounter.from_piece_model(piece_model)
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        count_tokens(make_documents(spark, EDGE_CASE_ROWS), counter), expected
    )
    assert count_tokens(make_documents(spark, []), counter).collect() == []


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF61' AS string) AS text")
    assert_same_rows(count_tokens(docs, WordPieceCounter(["a"], [])), [(1, 3, 3, 1)])
