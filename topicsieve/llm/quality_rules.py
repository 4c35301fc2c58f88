"""Quality filtering by weak supervision.

Heuristic rules (labelling functions) vote good, vote bad or abstain. Expectation-maximisation
estimates each rule's reliability from their agreement alone (Dawid and Skene, 1979), and a document
is kept if its posterior probability of being good meets a threshold. Failing a single rule
therefore does not necessarily drop a document.

Null text is treated as empty: its counts are 0 and it fails the base check. Rows are scored
individually, so null ids and duplicate rows are preserved. Added columns overwrite existing columns
of the same name. Fitting on an empty table leaves the model at its priors.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, struct, try_divide, when

from topicsieve.llm.batches import temp_column_name, with_text_fields
from topicsieve.llm.tables import stage
from topicsieve.llm.words import GOLDEN_RATIO_64, WHITE_SPACE, TokenizedTexts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

BAD, ABSTAIN, GOOD = range(3)
# Prior probabilities of the bad and good classes, and of a rule voting bad, abstaining or voting
# good given each class. Even a bad document passes most rules.
CLASS_PRIORS = np.array([0.15, 0.85])
VOTE_PRIORS = np.array([[0.35, 0.20, 0.45], [0.02, 0.18, 0.80]])


def _make_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# Every non-ASCII code point is treated as a letter and counted by its UTF-8 leading byte.
_CONTINUATION_MASK = _make_byte_mask(bytes(range(0x80, 0xC0)))
_LETTER_MASK = _make_byte_mask(
    string.ascii_letters.encode() + bytes(range(0xC0, 0x100))
)
_SENTENCE_END_MASK = _make_byte_mask(b".?!")
_CHARACTER_COUNT_MASKS = {
    "word_chars": ~(_CONTINUATION_MASK | _make_byte_mask(WHITE_SPACE)),
    "n_symbols": _make_byte_mask(b"#*$%&|<>"),
    "n_letters": _LETTER_MASK,
    "n_capitals": _make_byte_mask(string.ascii_uppercase.encode()),
}
COUNT_COLUMNS = (
    "n_words",
    *_CHARACTER_COUNT_MASKS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
    "n_letter_starts",
    "n_letter_ends",
    "n_sentences",
)


@dataclass(frozen=True)
class Rule:
    """A labelling function over the ratio ``count / per``.

    Votes good within the ``good`` range, bad outside ``tolerated``, and abstains otherwise.
    """

    name: str
    count: str
    per: str
    good: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        ratio = try_divide(self.count, self.per)
        return (
            when(ratio.between(*self.good), GOOD)
            .when(~ratio.between(*self.tolerated), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", good=(0, 0.03), tolerated=(0, 0.15)),
    Rule("letters", "n_letters", "word_chars", good=(0.9, 1), tolerated=(0.75, 1)),
    Rule("capitals", "n_capitals", "n_letters", good=(0, 0.15), tolerated=(0, 0.4)),
    Rule("word_length", "word_chars", "n_words", good=(3.5, 9), tolerated=(2.5, 14)),
    Rule(
        "word_starts", "n_letter_starts", "n_words", good=(0.9, 1), tolerated=(0.75, 1)
    ),
    Rule(
        "word_ends", "n_letter_ends", "n_words", good=(0.7, 0.97), tolerated=(0.55, 1)
    ),
    Rule(
        "sentences", "n_sentences", "n_words", good=(0.02, 0.25), tolerated=(0.002, 0.5)
    ),
    Rule("repeated_lines", "n_dup_lines", "n_lines", good=(0, 0.1), tolerated=(0, 0.3)),
    Rule(
        "repeated_phrases",
        "n_repeat_words",
        "n_words",
        good=(0, 0.2),
        tolerated=(0, 0.4),
    ),
    Rule(
        "doubled_words",
        "n_doubled_words",
        "n_words",
        good=(0, 0.06),
        tolerated=(0, 0.2),
    ),
)


def _flag_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in their text."""
    ngram_starts, ngram_hashes = words.windows(REPEAT_WINDOW)
    ngram_hashes += words.owners[ngram_starts].view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(ngram_hashes)
    ties = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = ngram_starts[order[np.concatenate((ties, ties + 1))]]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return is_repeated


def _compute_counts(texts: list[bytes]) -> dict:
    words = TokenizedTexts(texts)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
        for text in texts
    ]
    is_doubled = np.zeros(len(words.starts), bool)
    is_doubled[1:] = (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
    last_bytes = words.data[words.ends - 1]
    return {
        "n_words": words.counts,
        **{
            name: byte_counts[:, mask].sum(1)
            for name, mask in _CHARACTER_COUNT_MASKS.items()
        },
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": words.per_text(_flag_repeated_words(words)),
        "n_doubled_words": words.per_text(is_doubled),
        "n_letter_starts": words.per_text(_LETTER_MASK[words.data[words.starts]]),
        "n_letter_ends": words.per_text(
            (_LETTER_MASK | _CONTINUATION_MASK)[last_bytes]
        ),
        "n_sentences": words.per_text(_SENTENCE_END_MASK[last_bytes]),
    }


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` used by the rules, computed over each document's full text."""
    return with_text_fields(
        docs,
        "text",
        _compute_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model: class proportions and ``vote_rates[class, rule, vote]``."""

    rules: tuple[Rule, ...]
    class_shares: np.ndarray
    vote_rates: np.ndarray

    @classmethod
    def fit(
        cls,
        counts_df: DataFrame,
        rules: tuple[Rule, ...] = RULES,
        prior_weight: float = 0.05,
        max_steps: int = 200,
    ) -> "LabelModel":
        """Fit the model with EM on all rows, aggregated to at most 3 ** len(rules) vote patterns.

        The priors act as pseudo-counts worth a ``prior_weight`` fraction of the corpus. This keeps
        the two latent classes aligned with bad and good, even if the corpus contains only one.
        """
        patterns_df = counts_df.groupBy(
            *[rule.vote().alias(rule.name) for rule in rules]
        ).count()
        patterns = np.array(patterns_df.collect(), np.int64).reshape(-1, len(rules) + 1)
        votes = np.eye(3)[patterns[:, :-1]]
        pattern_counts = patterns[:, -1]
        pseudo_counts = CLASS_PRIORS * (prior_weight * pattern_counts.sum() + 20)
        shares = CLASS_PRIORS
        rates = np.repeat(VOTE_PRIORS[:, None], len(rules), axis=1)
        for _ in range(max_steps):
            joint = shares * np.exp(np.einsum("prv,crv->pc", votes, np.log(rates)))
            expected_counts = joint * (pattern_counts / joint.sum(1))[:, None]
            class_counts = expected_counts.sum(0) + pseudo_counts
            vote_counts = np.einsum("pc,prv->crv", expected_counts, votes)
            new_rates = (
                vote_counts + (pseudo_counts[:, None] * VOTE_PRIORS)[:, None]
            ) / class_counts[:, None, None]
            converged = np.abs(new_rates - rates).max() < 1e-7
            shares = class_counts / class_counts.sum()
            rates = new_rates
            if converged:
                break
        return cls(rules, shares, rates)

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        bad, good = self.class_shares[:, None, None] * self.vote_rates
        correct = bad[:, BAD] + good[:, GOOD]
        incorrect = bad[:, GOOD] + good[:, BAD]
        return {
            rule.name: float(c / (c + i))
            for rule, c, i in zip(self.rules, correct, incorrect)
        }

    def judge(self, counts_df: DataFrame, min_quality: float = 0.5) -> DataFrame:
        """Add the posterior probability ``quality`` and the ``base_failed`` and ``kept`` flags.

        A text that is too short or too repetitive fails the base check regardless of the votes.
        """
        log_odds = lit(math.log(self.class_shares[1] / self.class_shares[0]))
        for rule, weights in zip(
            self.rules, np.log(self.vote_rates[1] / self.vote_rates[0])
        ):
            log_odds += lit(weights.tolist())[rule.vote()]
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
        scored_df = counts_df.withColumns(
            {
                "base_failed": (n_words < MIN_WORDS) | is_repetitive,
                "quality": F.round(1 / (1 + exp(-log_odds)), 9),
            }
        )
        return scored_df.withColumn(
            "kept", ~col("base_failed") & (col("quality") >= min_quality)
        )


def assess_quality(docs: DataFrame, min_quality: float = 0.5) -> DataFrame:
    """Return ``doc_id``, counts, quality score and flags for each row. Scans the text once."""
    counts_df = stage(
        with_counts(docs.select("doc_id", "text")).drop("text"), "quality-counts"
    )
    return LabelModel.fit(counts_df).judge(counts_df, min_quality)


def filter_by_quality(docs: DataFrame, min_quality: float = 0.5) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged. Scans twice to avoid a join."""
    model = LabelModel.fit(with_counts(docs.select("text")))
    row_col = temp_column_name()
    scored_df = model.judge(
        with_counts(docs.select(struct("*").alias(row_col), "text")), min_quality
    )
    return scored_df.filter("kept").select(f"{row_col}.*")
