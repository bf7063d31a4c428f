"""Tests for the vectorised word splitter against a pure-Python reference."""

import re

from hypothesis import given
from hypothesis import strategies as st

from tapehouse.llm.words import (
    make_whitespace_splitter,
    make_alphanumeric_splitter,
    make_alphanumeric_symbol_splitter,
)

TEXTS = st.lists(st.text("ab\0é😀 \t\n\xa0", max_size=30), max_size=4)


def extract_words(splitter, texts):
    words = splitter(texts)
    return [
        texts[row][start:end]
        for row, start, end in zip(words.rows, words.starts, words.ends)
    ]


@given(TEXTS)
def test_words_and_lines_match_regex_reference(texts):
    expected_lines = [
        re.findall(r"\S+", line, re.ASCII)
        for text in texts
        for line in text.split("\n")
    ]
    tokens = extract_words(make_whitespace_splitter(), texts)
    line_bounds = make_whitespace_splitter()(texts).line_bounds
    assert [
        tokens[start:end] for start, end in zip(line_bounds, line_bounds[1:])
    ] == expected_lines


@given(TEXTS, st.integers(1, 3))
def test_shingle_hashes_are_equal_iff_ngrams_are_equal(texts, length):
    words = make_whitespace_splitter()(texts)
    tokens = extract_words(make_whitespace_splitter(), texts)
    starts = words.window_starts(length)
    ngrams = [tuple(tokens[start : start + length]) for start in starts]
    hashes = words.shingles(length)[starts].tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_splits_letters_symbols_and_ideographs():
    texts = ["Don’t—stop!! 42x\xa0中文"]
    assert extract_words(make_alphanumeric_splitter(), texts) == [
        "Don",
        "t",
        "stop",
        "42x",
        "中",
        "文",
    ]
    assert extract_words(make_alphanumeric_symbol_splitter(), texts)[:6] == [
        "Don",
        "’",
        "t",
        "—",
        "stop",
        "!!",
    ]
