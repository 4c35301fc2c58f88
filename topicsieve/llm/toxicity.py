"""Toxic passage detection using maximum-scoring segments.

A token's score is the log-odds of its word or one of its stems in toxic versus clean examples under
a Dirichlet prior (Monroe et al., 2008), minus a small per-token cost. A linear scan finds all
maximal segments (Ruzzo and Tompa, 1999). Each segment's significance is its E-value: the expected
number of segments scoring at least as high in a clean text of the same length (Karlin and Altschul,
1990). This avoids flagging clean texts for their length or diluting short passages in long texts.

Only the text is scored. A null or empty text has no passages and gets the same score as any other
text without passages. Rows are scored independently, so null ids and duplicate rows are preserved,
and empty input produces empty output. Output columns overwrite existing columns of the same name.
With no training examples, every score is 0.5.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log

from topicsieve.llm.batches import share, iter_text_slices, sum_by_key, with_text_fields
from topicsieve.llm.supervision import Calibration, sample_labelled_examples
from topicsieve.llm.tables import stage
from topicsieve.llm.words import TokenizedTexts, sorted_unique
from topicsieve.operators.partitioning import spread

STEM_BYTES = (4, 5, 6, 7)
TOKEN_COST = 0.05
# Minimum log-odds and log-likelihood ratio for a feature to contribute to the score.
MIN_LOG_ODDS, MIN_SURPRISE = 1.5, 5.0
# A passage is significant if its E-value is below this threshold.
MAX_EXPECTED = 0.1

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_SEGMENT_SCHEMA = "first_token long, last_token long, score double"


def _extract_features(texts: Sequence[bytes]) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokens and a matrix of word and stem fingerprints, with one row per token."""
    lowercased = (text.decode(errors="replace").lower().encode() for text in texts)
    tokens = TokenizedTexts(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in lowercased]
    )
    prefixes = tokens.first_bytes(8)
    lengths = tokens.ends - tokens.starts
    stems = [
        np.where(lengths > n, prefixes & np.uint64(256**n - 1), tokens.hashes)
        for n in STEM_BYTES
    ]
    return tokens, np.column_stack((tokens.hashes, *stems)).view(np.int64)


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], token_cost: float
) -> list[tuple]:
    """Return (first token, last token, score) for every maximal segment, in linear time.

    Every token incurs ``token_cost``. ``positions`` must be ascending, and the corresponding
    ``scores`` must exceed ``token_cost``.
    """
    stack: list[tuple] = []
    cumulative_score = 0.0
    for position, score in zip(positions, scores):
        first, start_total = position, cumulative_score - token_cost * position
        cumulative_score += score
        end_total, prev_idx = (
            cumulative_score - token_cost * (position + 1),
            len(stack) - 1,
        )
        while True:
            # Each segment points to the nearest earlier segment with a lower starting total.
            while prev_idx >= 0 and stack[prev_idx][2] >= start_total:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= end_total:
                break
            merge_idx = prev_idx
            first, _, start_total, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, position, start_total, end_total, prev_idx))
    return [
        (first, last, end_total - start_total)
        for first, last, start_total, end_total, _ in stack
    ]


@dataclass(frozen=True)
class Lexicon:
    """Discriminative features and their document frequencies per class, in ``counts[label]``.

    ``shares`` holds each class's fraction of all feature occurrences.
    """

    features: pd.Index
    counts: np.ndarray
    shares: np.ndarray
    prior: float

    def segments(
        self, texts: Sequence[bytes], held_out_label: int | None = None
    ) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return the token count and maximal segments of each text.

        For training examples, pass their label as ``held_out_label`` to score them leave-one-out.
        """
        tokens, features = _extract_features(texts)
        lexicon_idx = self.features.get_indexer(features.ravel())
        matches = np.flatnonzero(lexicon_idx >= 0)
        counts = self.counts[:, lexicon_idx[matches]]
        if held_out_label is not None:
            counts[held_out_label] -= 1
        token_scores = np.zeros(len(features))
        np.maximum.at(
            token_scores, matches // features.shape[1], self._log_odds(counts)
        )
        scored_positions = np.flatnonzero(token_scores)
        positions_by_text = np.split(
            scored_positions, np.searchsorted(scored_positions, tokens.bounds[1:-1])
        )
        return tokens.counts, [
            find_maximal_segments(
                (positions - start).tolist(),
                token_scores[positions].tolist(),
                TOKEN_COST,
            )
            for positions, start in zip(positions_by_text, tokens.bounds)
        ]

    def _log_odds(self, counts: np.ndarray) -> np.ndarray:
        """Return smoothed log-odds, or 0 for features below either threshold.

        Smoothing adds ``prior`` pseudo-counts per feature, split between classes by ``shares``.
        """
        rates = counts / self.shares[:, None]
        log_odds = np.log((rates[1] + self.prior) / (rates[0] + self.prior))
        log_likelihood_ratio = (
            counts * np.log(np.maximum(rates, 1) / np.maximum(counts.sum(0), 1))
        ).sum(0)
        return np.where(
            (log_odds >= MIN_LOG_ODDS) & (log_likelihood_ratio >= MIN_SURPRISE),
            log_odds,
            0,
        )


def _build_lexicon(examples: DataFrame, prior: float) -> Lexicon:
    partial_counts = spread(examples).mapInArrow(
        _count_features, "feature long, clean long, toxic long"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    counts_df = stage(
        partial_counts.groupBy("feature").agg(*sum_exprs), "feature-counts"
    )
    totals = np.array([1 + (total or 0) for total in counts_df.agg(*sum_exprs).first()])
    shares = totals / totals.sum()
    # Subtract one clean example to retain features that only qualify in leave-one-out scoring.
    clean_count = greatest(col("clean") - 1, lit(0))
    odds = (col("toxic") / shares[1] + prior) / (clean_count / shares[0] + prior)
    selected_features = counts_df.where(
        (col("toxic") > 1) & (log(odds) >= MIN_LOG_ODDS)
    ).toArrow()
    features, *counts = (column.to_numpy() for column in selected_features.columns)
    return Lexicon(pd.Index(features), np.array(counts), shares, prior)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_feature_counts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for label in (0, 1):
                for texts in iter_text_slices(
                    batch["text"].filter(batch["label"].to_numpy() == label)
                ):
                    tokens, features = _extract_features(texts)
                    features_by_text = np.split(features, tokens.bounds[1:-1])
                    occurrences = np.concatenate(
                        [sorted_unique(matrix.ravel()) for matrix in features_by_text]
                    )
                    yield occurrences, np.broadcast_to(
                        [[1 - label], [label]], (2, len(occurrences))
                    )

    for features, (clean, toxic) in sum_by_key(iter_feature_counts()):
        yield pa.record_batch({"feature": features, "clean": clean, "toxic": toxic})


@dataclass(frozen=True)
class ChanceSegments:
    """Null model for clean text: ``rate`` segments per token, with exponential score ``decay``.

    Under this model, the maximum score in a clean text follows a Gumbel distribution.
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, n_tokens: int, scores: Sequence[float]) -> "ChanceSegments":
        """Fit by maximum likelihood, adding one pseudo-observation so ``scores`` may be empty."""
        total_excess = sum(scores) - (MIN_LOG_ODDS - TOKEN_COST) * len(scores)
        return cls(
            (len(scores) + 1) / (n_tokens + 10**4),
            (len(scores) + 1) / (total_excess + 1),
        )

    def significant(self, n_tokens: int, segments: Iterable[tuple]) -> list[tuple]:
        """Return the significant segments, each with its log E-value appended."""
        log_expected_total = np.log(self.rate * max(n_tokens, 1))
        min_score = MIN_LOG_ODDS - TOKEN_COST
        candidates = [
            (*segment, log_expected_total - self.decay * (segment[2] - min_score))
            for segment in segments
        ]
        return [passage for passage in candidates if passage[3] < np.log(MAX_EXPECTED)]


def _compute_evidence_scores(passages: Sequence[list[tuple]]) -> np.ndarray:
    """Return one feature per text: ``log1p`` of the summed significance of its passages."""
    sums = [
        sum(np.log(MAX_EXPECTED) - passage[3] for passage in text_passages)
        for text_passages in passages
    ]
    return np.log1p(sums).reshape(-1, 1)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: ChanceSegments
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of being toxic, and all significant ``passages``."""
        broadcast_model = share(docs.sparkSession, self)

        def score_texts(texts: list[bytes]) -> dict:
            model = broadcast_model.value
            passages = list(
                map(model.chance.significant, *model.lexicon.segments(texts))
            )
            scores = model.calibration.probabilities(_compute_evidence_scores(passages))
            return {"score": scores, "passages": passages}

        schema = f"score double, passages array<struct<{_SEGMENT_SCHEMA}, log_expected double>>"
        return with_text_fields(docs, "text", score_texts, schema)


def fit(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000, prior: float = 5.0
) -> ToxicityModel:
    """Train on up to ``max_examples`` rows of ``labels`` (``doc_id``, ``label``; 1 is toxic)."""
    examples = sample_labelled_examples(docs, labels, max_examples)
    lexicon = _build_lexicon(examples, prior)
    broadcast_lexicon = share(docs.sparkSession, lexicon)

    def segment_examples(label: int) -> DataFrame:
        def segment_texts(texts: list[bytes]) -> dict:
            return dict(
                zip(
                    ("n_tokens", "segments"),
                    broadcast_lexicon.value.segments(texts, label),
                )
            )

        schema = f"n_tokens long, segments array<struct<{_SEGMENT_SCHEMA}>>"
        return with_text_fields(
            examples.where(f"label = {label}"), "text", segment_texts, schema
        )

    rows = sorted(segment_examples(0).union(segment_examples(1)).drop("text").collect())
    clean_rows = [row for row in rows if not row.label]
    scores = [segment.score for row in clean_rows for segment in row.segments]
    null_model = ChanceSegments.fit(sum(row.n_tokens for row in clean_rows), scores)
    evidence = _compute_evidence_scores(
        [null_model.significant(row.n_tokens, row.segments) for row in rows]
    )
    calibration = Calibration.fit(evidence, np.array([row.label for row in rows]))
    return ToxicityModel(lexicon, null_model, calibration)
