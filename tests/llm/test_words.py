"""Tests that vectorised word splitting matches reference regular expressions on arbitrary text."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import words

TEXTS = st.lists(
    st.none() | st.text("aAbZ1 \n\t,_\0é漢😀 ", max_size=20), min_size=1, max_size=6
)
PATTERNS = {
    "lines": (words.SPLIT_LINES, rb"[^\n]+", False),
    "spaced": (words.SPLIT_WHITESPACE, rb"[^\x20\x09-\x0D]+", False),
    "lower spaced": (words.SPLIT_WHITESPACE_LOWER, rb"[^\x20\x09-\x0D]+", True),
    "lower bare": (
        words.SPLIT_NON_ALNUM_LOWER,
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        True,
    ),
}


@pytest.mark.parametrize("name", PATTERNS)
@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_split_words_matches_regex(name, texts):
    split_mode, pattern, fold_case = PATTERNS[name]
    tokenized = words.split_words(
        pa.array(["skipped", *texts], pa.string())[1:], split_mode
    )
    actual_words = tokenized.vocabulary.take(tokenized.ids).to_pylist()
    for text, start, end in zip(texts, tokenized.bounds, tokenized.bounds[1:]):
        text_bytes = (text or "").encode()
        assert actual_words[start:end] == re.findall(
            pattern, text_bytes.lower() if fold_case else text_bytes
        )


def test_text_slices_cover_batch_and_limit_byte_size():
    texts = pa.array(["x" * 700_000] * 9 + [None, "x" * 5_000_000, ""])
    slices = list(words.iter_text_slices(texts))
    assert [
        index
        for text_slice in slices
        for index in range(text_slice.start, text_slice.stop)
    ] == list(range(len(texts)))
    assert len(slices) >= 4
