"""Brute-force reference implementations of the operators. Documents are (doc_id, text) pairs."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def compute_base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word code points, symbols, duplicate lines, and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def compute_unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's token count, in-vocabulary token count and smoothed log10 probability.

    ``None`` serves as the end-of-text token.
    """
    vocab_counts = Counter(
        token for text in train_texts for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = vocab_counts.total() + 0.1 * (len(vocab_counts) + 1)
    counts_per_text = [
        [vocab_counts[token] for token in [*split_lowercase_words(text), None]]
        for text in texts
    ]
    return [
        (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((count + 0.1) / smoothed_total) for count in counts),
        )
        for counts in counts_per_text
    ]


def compute_jaccard_components(
    docs: list[tuple], shingle_words: int, threshold: str
) -> list[tuple]:
    """Return each document's id, shingle count, lowest id in its connected component and degree."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for i, (_, text) in enumerate(docs):
        words = split_lowercase_words(text)
        starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(i)
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    neighbors = []
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in shingles for j in inverted_index[shingle] if j != i
        )
        union_sizes = {
            j: len(shingles) + len(shingle_sets[j]) - n for j, n in overlaps.items()
        }
        neighbors.append(
            [
                j
                for j, n in overlaps.items()
                if n * denominator >= numerator * union_sizes[j]
            ]
        )
    component_ids = {}
    for root in sorted(
        range(len(docs)), key=lambda n: (docs[n][0] is None, docs[n][0] or 0)
    ):
        stack = [root]
        while stack:
            if (i := stack.pop()) not in component_ids:
                component_ids[i] = docs[root][0]
                stack += neighbors[i]
    return [
        (doc[0], len(shingle_sets[n]), component_ids[n], len(neighbors[n]))
        for n, doc in enumerate(docs)
    ]


def remove_repeated_spans(docs: list[tuple], window_size: int) -> list[tuple]:
    """Return each document's id, removed spans and remaining bytes, keeping first occurrences."""
    seen, results = set(), []
    for doc_id, text in docs:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                removal_mask[start : start + window_size] = b"x" * window_size
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return results
