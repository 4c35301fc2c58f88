import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from topicsieve.llm.words import TokenizedTexts

TEXTS_STRATEGY = st.lists(
    st.text("ab\x00é \n\t\x1c", max_size=40).map(str.encode), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_tokenization_matches_bytes_split(texts):
    tokenized = TokenizedTexts(texts)
    words = [
        bytes(tokenized.data[start:end])
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert words == [word for text in texts for word in text.split()]
    assert tokenized.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, tokenized.hashes)))
        == len(set(words))
        == len(set(tokenized.hashes))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_windows_do_not_cross_document_boundaries(texts, window_size):
    word_lists = [text.split() for text in texts]
    expected = [
        tuple(words[start : start + window_size])
        for words in word_lists
        for start in range(len(words) - window_size + 1)
    ]
    _, hashes = TokenizedTexts(texts).windows(window_size)
    assert len(hashes) == len(expected)
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = [
        b"a" * position + b"b" + b"a" * (999 - position) for position in range(1000)
    ]
    assert len(np.unique(TokenizedTexts(variants).hashes)) == 1000
