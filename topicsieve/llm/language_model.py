"""Score texts with a hashed maximum-entropy language model.

A text is tokenized into words, with A to Z lowercased, plus one end-of-text token. The softmax is
factored by word class (Goodman, 2001): the vocabulary is range-partitioned alphabetically into
classes with similar token counts, and a token's probability is P(class) * P(word | class). Both
factors are log-linear models over hashed n-gram and skip-gram features of the preceding words
(Mikolov et al., 2011), initialized to the unigram model. Every training word is a distinct outcome.

The number of classes and of within-class weights grows linearly with the corpus. Those weights are
stored in a table with one row per class, and tokens are shuffled by class. Only the weights that
predict the class are broadcast; they grow with the square root of the corpus size.

A null text is treated as empty and has only the end-of-text token. Rows are scored independently,
so null ids and duplicate rows are preserved, and every occurrence counts. Only ``doc_id`` and
``text`` are read. A model fitted on no documents has only the unknown word and scores every text 0.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from topicsieve.llm.batches import (
    iter_chunks,
    limit_arrow_batches,
    pack_runs,
    iter_row_slices,
    share,
    iter_text_slices,
    sum_by_key_across_tasks,
    sum_by_key,
    sum_dense_array,
    aggregate_chunks,
    unpack_runs,
    to_utf8_bytes,
    with_text_fields,
)
from topicsieve.llm.choice_tree import ChoiceTree, Descent
from topicsieve.llm.tables import stage
from topicsieve.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    counts_to_offsets,
    run_start_mask,
    mix64,
)
from topicsieve.operators.partitioning import spread
from topicsieve.sources.scratch import scratch_scope

SMOOTHING = 0.1
# A class's tokens and weights must fit in one task, so a larger corpus gets more classes.
TOKENS_PER_CLASS, MIN_CLASSES = 2**20, 16
# Weights per feature template: per word model, and for the class model per sqrt(token count).
# The first must be a power of two up to 2**24, so that three bytes of a context hash can index it.
CELLS_PER_CLASS = TOKENS_PER_CLASS // 2
CELLS_PER_ROOT = 128
# Classes are processed in several passes to limit how many tokens are in shuffle files at once.
# Every pass scans all texts. Scoring uses more passes because it also keeps the texts on disk.
TRAINING_TURNS, SCORING_TURNS = 2, 3
# The lags of the context tokens in each feature: a bigram, a trigram and two skip bigrams.
CONTEXT_TEMPLATES = ((1,), (1, 2), (2,), (3,))
# Each task emits a full gradient table, so it should read about this many tokens to amortize that.
TOKENS_PER_TASK = 2**22
# Words with a relative frequency of at least 1/N are broadcast, which limits them to N words.
MAX_BROADCAST_WORDS = 2**21

# Sentinel token that cannot occur in valid UTF-8.
_END_OF_TEXT = b" \xff"
# Columns that are summed over the tokens of a text.
_SUM_COLUMNS = ("n_known", "log_counts", "log_factors")


def _tokenize(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts([text.lower() + _END_OF_TEXT for text in texts])


def _encode_prefixes(tokens: TokenizedTexts) -> np.ndarray:
    """Encode the first four bytes of each token as an order-preserving integer."""
    return tokens.first_bytes(4).astype("<u4").view(">u4").astype(np.int64)


def _compute_sort_keys(hashes: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """Return keys that sort words alphabetically by prefix, breaking ties by hash."""
    return prefixes << 30 | hashes.view(np.int64) & (2**30 - 1)


def _lag_fingerprints(
    tokens: TokenizedTexts, distance: int, indices: np.ndarray | None
) -> np.ndarray:
    """Return the hash ``distance`` tokens before each token, or a sentinel at the start of a text."""
    pad_indices = tokens.bounds[:-1, None] + np.arange(distance)
    pad_indices = pad_indices[pad_indices < tokens.bounds[1:, None]]
    if indices is None:
        lagged_hashes = np.roll(tokens.hashes, distance)
    else:
        lagged_hashes = tokens.hashes.take(indices - distance, mode="clip")
        positions = np.searchsorted(indices, pad_indices)
        pad_indices = positions[
            positions < np.searchsorted(indices, pad_indices, side="right")
        ]
    lagged_hashes[pad_indices] = GOLDEN_RATIO_64
    return lagged_hashes


def _hash_contexts(
    tokens: TokenizedTexts, indices: np.ndarray | None = None
) -> np.ndarray:
    """Hash the fingerprints of the preceding words for each token and feature template.

    ``indices`` optionally selects a subset of the tokens and must be in ascending order.
    """
    lagged = {
        distance: _lag_fingerprints(tokens, distance, indices)
        for distance in set().union(*CONTEXT_TEMPLATES)
    }
    contexts = np.empty((len(lagged[1]), len(CONTEXT_TEMPLATES)), np.uint32)
    for template, distances in enumerate(CONTEXT_TEMPLATES):
        context = lagged[distances[0]]
        for distance in distances[1:]:
            context = mix64(context) + lagged[distance]
        contexts[:, template] = context >> np.uint64(32)
    return contexts


@dataclass(frozen=True)
class WordClasses:
    """Sort-key boundaries of the classes, their smoothed counts, and which have multiple words."""

    edges: np.ndarray
    mass: np.ndarray
    has_choice: np.ndarray

    def of(self, hashes: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """Return the class id of each word."""
        return self._of_spellings(_compute_sort_keys(hashes, prefixes))

    def events(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the context hashes and class id of each token."""
        return _hash_contexts(tokens), self.of(tokens.hashes, _encode_prefixes(tokens))

    def in_turn(
        self, tokens: TokenizedTexts, shards: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and shard ids of the tokens whose class is in the current pass.

        A pass covers a contiguous range of classes, so tokens outside it skip the class lookup.
        """
        first, last = np.flatnonzero(shards >= 0)[[0, -1]]
        bounds = np.concatenate(([0], self.edges, [np.iinfo(np.int64).max]))
        sort_keys = _compute_sort_keys(tokens.hashes, _encode_prefixes(tokens))
        candidates = np.flatnonzero(
            (sort_keys >= bounds[first]) & (sort_keys < bounds[last + 1])
        )
        shard_ids = shards[self._of_spellings(sort_keys[candidates])]
        assigned = np.flatnonzero(shard_ids >= 0)
        return candidates[assigned], shard_ids[assigned]

    def _of_spellings(self, sort_keys: np.ndarray) -> np.ndarray:
        """Map sort keys to class ids by vectorized binary search (faster than ``np.searchsorted``)."""
        class_ids = np.zeros(len(sort_keys), np.int64)
        n_bits = len(self.edges).bit_length()
        edges = np.full(2**n_bits, np.iinfo(np.int64).max)
        edges[: len(self.edges)] = self.edges
        for bit in reversed(range(n_bits)):
            in_upper_half = (
                edges[2**bit - 1 :: 2 ** (bit + 1)].take(class_ids, mode="wrap")
                <= sort_keys
            )
            class_ids += class_ids
            class_ids += in_upper_half
        return class_ids

    def turns(self, n_passes: int) -> list[np.ndarray]:
        """Return a class-to-shard mapping for each pass.

        Single-word classes and classes in other passes map to -1. Each pass covers a contiguous
        range of classes, and passes are roughly balanced by token count.
        """
        mass = self.mass * self.has_choice
        pass_ids = (np.cumsum(mass) - mass / 2) * n_passes // max(mass.sum(), 1)
        pass_masks = (self.has_choice & (pass_ids == n) for n in range(n_passes))
        return [
            np.where(mask, np.cumsum(mask) - 1, -1) for mask in pass_masks if mask.any()
        ]


@dataclass(frozen=True)
class MaxEntClassModel:
    """Model of the probability of a token's class given the preceding words."""

    classes: WordClasses
    tree: ChoiceTree
    weights: np.ndarray

    def log10_factors(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return log10(P(class | context) / smoothed class count) for each token."""
        contexts, class_ids = self.classes.events(tokens)
        log_probs = self.tree.log10_probabilities(self.weights, contexts, class_ids)
        return log_probs - np.log10(self.classes.mass)[class_ids]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted class-factored language model.

    ``vocabulary`` holds the exact ``count`` of every training ``word``, keyed by fingerprint.
    ``word_models`` has one DataFrame per scoring pass, with the words and weights of its classes.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    max_ent: MaxEntClassModel
    word_models: list[DataFrame]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        steps: int = 4,
        table_bits: int | None = None,
        learning_rate: float = 0.5,
        prior: float = 4.0,
    ) -> "LanguageModel":
        """Build the vocabulary, then train for one epoch of ``steps`` gradient updates.

        Documents are assigned to steps by hash and their gradients are summed, so the model does
        not depend on cluster size. Each weight's update is its gradient divided by its accumulated
        curvature, to which ``prior`` adds a Gaussian penalty. ``table_bits`` sets the size of the
        broadcast tables, which by default scales with the corpus.
        """
        limit_arrow_batches(docs.sparkSession)
        step_id = pmod(xxhash64("doc_id"), lit(steps))
        texts = docs.select(step_id.alias("step"), to_utf8_bytes("text").alias("text"))
        partial_counts = spread(texts).mapInArrow(
            _count_words, "word long, initial long, count long"
        )
        word_counts = partial_counts.groupBy("word", "initial").agg(
            F.sum("count").alias("count")
        )
        vocabulary = stage(word_counts, "vocabulary")
        n_tokens, n_words = vocabulary.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()

        classes = _build_word_classes(vocabulary, n_tokens)
        optimizer = Descent(steps, learning_rate, prior)
        table_size = (
            CELLS_PER_ROOT * math.isqrt(n_tokens)
            if table_bits is None
            else 2**table_bits
        )
        tree = ChoiceTree(classes.mass)
        model = MaxEntClassModel(
            classes, tree, tree.zero_weights(len(CONTEXT_TEMPLATES), table_size)
        )
        curvature = np.zeros_like(model.weights)
        for step in range(steps):
            batch = texts.where(col("step") == step).select("text")
            batch = batch.coalesce(math.ceil((n_tokens + 1) / steps / TOKENS_PER_TASK))
            _update_class_weights(batch, model, curvature, optimizer)
        word_models = _train_word_models(texts, vocabulary, classes, optimizer)
        return cls(vocabulary, n_tokens, n_words, model, word_models)

    def score(
        self, docs: DataFrame, broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``score`` and the unigram ``base_score`` for each row.

        Scores are log10 probabilities of the whole text. Counts are broadcast for frequent words
        and single-word classes. All other counts are looked up after shuffling tokens by class.
        """
        classes = self.max_ent.classes
        min_broadcast_count = self.n_tokens / broadcast_words
        is_frequent = col("count") >= min_broadcast_count
        singleton_words = _placed(
            self.vocabulary.where(~is_frequent), classes, -1 * classes.has_choice
        )
        broadcast_vocab = self.vocabulary.where(is_frequent).unionByName(
            singleton_words.drop("shard")
        )
        broadcast_vocab = broadcast_vocab.select("word", "count").toArrow()
        log_counts = np.log10(broadcast_vocab["count"].to_numpy() + SMOOTHING)
        lookup = pd.Index(broadcast_vocab["word"].to_numpy()), np.append(
            log_counts, math.log10(SMOOTHING)
        )
        broadcast_state = share(docs.sparkSession, (self.max_ent, *lookup))

        def compute_partial_scores(texts: list[bytes]) -> dict:
            max_ent, word_index, log_counts = broadcast_state.value
            tokens = _tokenize(texts)
            word_ids = word_index.get_indexer(tokens.hashes.view(np.int64))
            return {
                "n_tokens": tokens.counts,
                "n_known": tokens.per_text(word_ids >= 0),
                "log_counts": tokens.per_text(log_counts[word_ids]),
                "log_factors": tokens.per_text(max_ent.log10_factors(tokens)),
            }

        schema = "n_tokens long, n_known long, log_counts double, log_factors double"
        partial_scores = with_text_fields(
            docs.select("doc_id", "text"), "text", compute_partial_scores, schema
        )
        partial_scores = partial_scores.withColumn(
            "row_no", monotonically_increasing_id()
        )
        partial_scores = stage(partial_scores, "partial-scores")
        texts = partial_scores.select("row_no", to_utf8_bytes("text").alias("text"))
        word_scores = (
            _sum_word_scores(texts, models, classes, shards, min_broadcast_count)
            for models, shards in zip(self.word_models, classes.turns(SCORING_TURNS))
        )
        sums = reduce(
            DataFrame.union, word_scores, partial_scores.select("row_no", *_SUM_COLUMNS)
        )
        sums = sums.groupBy("row_no").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        log_mass = math.log10(self.n_tokens + SMOOTHING * (self.n_words + 1))
        joined = partial_scores.drop(*_SUM_COLUMNS).join(sums, "row_no")
        return joined.select(
            "doc_id",
            "n_tokens",
            col("n_known").cast("long"),
            (col("log_counts") - col("n_tokens") * log_mass).alias("base_score"),
            least(col("log_counts") + col("log_factors"), lit(0.0)).alias("score"),
        )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_slice(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        tokens = _tokenize(texts)
        codes, words = pd.factorize(tokens.hashes)
        counts = np.bincount(codes)
        prefixes = np.empty(len(words), np.int64)
        prefixes[codes] = _encode_prefixes(tokens)
        return words, np.stack((prefixes * counts, counts))

    partial_counts = (
        count_slice(texts)
        for batch in batches
        for texts in iter_text_slices(batch["text"])
    )
    for words, (prefix_sums, counts) in sum_by_key(partial_counts):
        prefixes = prefix_sums // counts
        yield pa.record_batch(
            {"word": words.view(np.int64), "initial": prefixes, "count": counts}
        )


def _build_word_classes(vocabulary: DataFrame, n_tokens: int) -> WordClasses:
    """Range-partition the vocabulary into classes with roughly equal token counts.

    A very frequent word gets its own class. Every other class reserves an unknown-word outcome.
    """

    def get_sort_keys(words: pa.Table | pa.RecordBatch) -> np.ndarray:
        return _compute_sort_keys(words["word"].to_numpy(), words["initial"].to_numpy())

    # Sample a few dozen words per class, weighted by count, as candidate split points.
    tokens_per_class = min(TOKENS_PER_CLASS, n_tokens // MIN_CLASSES + 1)
    sampled_words = vocabulary.where(
        pmod("word", lit(tokens_per_class)) < 64 * col("count")
    ).toArrow()
    edges = np.add.outer(np.unique(get_sort_keys(sampled_words)), [0, 1]).ravel()

    def update_histogram(sums: np.ndarray, words: pa.RecordBatch) -> None:
        bins = np.searchsorted(edges, get_sort_keys(words), side="right")
        np.add.at(sums[0], bins, words["count"].to_numpy())
        np.add.at(sums[1], bins, 1)

    counts, n_words = sum_dense_array(
        vocabulary, update_histogram, (2, len(edges) + 1), np.int64
    )
    is_sampled = np.arange(len(counts)) % 2 == 1
    is_singleton = is_sampled & (2 * counts >= tokens_per_class)
    is_size_boundary = run_start_mask(
        counts_to_offsets(counts)[:-1] // tokens_per_class
    )
    class_starts = np.flatnonzero(
        is_size_boundary | is_singleton | np.roll(is_singleton, 1)
    )
    n_outcomes = np.add.reduceat(n_words, class_starts) + np.logical_or.reduceat(
        ~is_sampled, class_starts
    )
    mass = np.add.reduceat(counts, class_starts) + SMOOTHING * n_outcomes
    return WordClasses(edges[class_starts[1:] - 1], mass, n_outcomes > 1)


def _update_class_weights(
    texts: DataFrame, model: MaxEntClassModel, curvature: np.ndarray, optimizer: Descent
) -> None:
    """Apply one gradient step in place, staging the summed gradient and fetching it by partition."""
    spark = texts.sparkSession
    shape = (*model.weights.shape, 2)
    classes, tree = model.classes, model.tree
    # Broadcasting a bare array avoids an in-memory copy.
    broadcast_weights = spark.sparkContext.broadcast(
        model.weights if model.weights.any() else None
    )

    def accumulate_gradients(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for text_slice in iter_text_slices(batch["text"]):
            tree.add_errors(
                sums, broadcast_weights.value, *classes.events(_tokenize(text_slice))
            )

    with scratch_scope(spark):
        gradient_chunks = stage(
            aggregate_chunks(texts, accumulate_gradients, shape, np.float32),
            "class-errors",
        )
        broadcast_weights.destroy()
        for start, sums in iter_chunks(
            gradient_chunks.toLocalIterator(), shape, np.float32
        ):
            weight_slice = slice(start // 2, (start + len(sums)) // 2)
            optimizer.move(
                model.weights.ravel()[weight_slice],
                curvature.ravel()[weight_slice],
                sums,
            )


def _pack_tokens_by_shard(
    texts: DataFrame, tag_col: str, classes: WordClasses, shards: np.ndarray
) -> DataFrame:
    """Pack one pass's tokens by ``shard``, with their word hashes, contexts and ``tag_col`` values.

    To reduce shuffle size, tags are run-length encoded and each context hash is truncated to its
    three leading bytes, which determine its weight index within a class.
    """

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in (
            batch[rows] for batch in batches for rows in iter_row_slices(batch["text"])
        ):
            tokens = _tokenize(batch_slice["text"].to_pylist())
            indices, shard_ids = classes.in_turn(tokens, shards)
            order = np.argsort(
                shard_ids.astype(np.min_scalar_type(len(shards))), kind="stable"
            )
            tags = (
                batch_slice[tag_col]
                .to_numpy()
                .repeat(np.diff(np.searchsorted(indices, tokens.bounds)))
            )
            shard_ids, tags = shard_ids[order], tags[order]
            shard_starts = np.flatnonzero(run_start_mask(shard_ids))
            run_starts = np.flatnonzero(
                run_start_mask(shard_ids) | run_start_mask(tags)
            )
            shard_run_starts = np.searchsorted(run_starts, shard_starts)
            run_lengths = np.diff(run_starts, append=len(shard_ids)).astype(np.uint32)
            contexts = _hash_contexts(tokens, indices).take(order, axis=0)
            packed = {
                "words": pack_runs(tokens.hashes[indices][order], shard_starts),
                "context_heads": pack_runs(
                    (contexts >> 16).astype(np.uint16), shard_starts
                ),
                "context_tails": pack_runs(
                    (contexts >> 8).astype(np.uint8), shard_starts
                ),
                "tags": pack_runs(tags[run_starts], shard_run_starts),
                "lengths": pack_runs(run_lengths, shard_run_starts),
            }
            if len(shard_starts):
                yield pa.record_batch(
                    {"shard": shard_ids[shard_starts].astype(np.int32), **packed}
                )

    schema = (
        "shard int, words binary, context_heads binary, context_tails binary, tags binary,"
        " lengths binary"
    )
    return spread(texts).mapInArrow(pack_batches, schema)


def _unpack_tokens(
    packed: pa.Table | pa.RecordBatch, known: pd.Index
) -> tuple[np.ndarray, ...]:
    """Return the contexts and outcome of each token, and the tag and length of each run.

    Outcome 0 is the unknown word.
    """
    contexts = unpack_runs(packed["context_heads"], np.uint16).astype(np.uint32)
    contexts <<= 8
    contexts |= unpack_runs(packed["context_tails"], np.uint8)
    contexts <<= 8
    outcomes = known.get_indexer(unpack_runs(packed["words"], np.int64)) + 1
    tags = unpack_runs(packed["tags"], np.int64)
    run_lengths = unpack_runs(packed["lengths"], np.uint32)
    return contexts.reshape(-1, len(CONTEXT_TEMPLATES)), outcomes, tags, run_lengths


def _placed(
    vocabulary: DataFrame, classes: WordClasses, shards: np.ndarray
) -> DataFrame:
    """Add a ``shard`` column to the vocabulary, dropping words whose class has no shard."""

    def assign_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = shards[
                classes.of(batch["word"].to_numpy(), batch["initial"].to_numpy())
            ]
            yield batch.append_column("shard", pa.array(shard_ids, pa.int32())).filter(
                shard_ids >= 0
            )

    return vocabulary.mapInArrow(
        assign_shards, "word long, initial long, count long, shard int"
    )


def _build_word_tree(counts: np.ndarray) -> ChoiceTree:
    return ChoiceTree(np.append(0, counts) + SMOOTHING)


def _partition_by_shard(
    class_data: DataFrame, packed_tokens: DataFrame, shards: np.ndarray
) -> DataFrame:
    """Union both DataFrames and repartition them into one partition per class in the pass."""
    combined = class_data.unionByName(packed_tokens, allowMissingColumns=True)
    return combined.repartitionById(int(shards.max()) + 1, "shard")


def _train_word_models(
    texts: DataFrame, vocabulary: DataFrame, classes: WordClasses, optimizer: Descent
) -> list[DataFrame]:
    """Train the per-class word models and regroup them by scoring pass."""

    def get_shard_offset(shards: np.ndarray) -> int:
        return int(classes.has_choice[: np.argmax(shards >= 0)].sum())

    shard = col("shard")
    fitted_models = []
    scoring_models = []
    for shards in classes.turns(TRAINING_TURNS):
        models = _fit_word_weights(texts, vocabulary, classes, shards, optimizer)
        fitted_models.append(
            models.withColumn("shard", shard + get_shard_offset(shards))
        )
    for shards in classes.turns(SCORING_TURNS):
        offset = get_shard_offset(shards)
        pass_models = reduce(DataFrame.union, fitted_models).where(
            shard.between(offset, offset + int(shards.max()))
        )
        scoring_models.append(pass_models.withColumn("shard", shard - offset))
    return scoring_models


def _fit_word_weights(
    texts: DataFrame,
    vocabulary: DataFrame,
    classes: WordClasses,
    shards: np.ndarray,
    optimizer: Descent,
) -> DataFrame:
    """Fit the word model of each class in a pass. These weights are not shared between classes."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        columns = table.select(["word", "initial", "count"]).drop_null().columns
        words, prefixes, counts = (column.to_numpy() for column in columns)
        order = np.lexsort((words, prefixes))
        words, counts = words[order], counts[order]
        contexts, outcomes, tags, run_lengths = _unpack_tokens(table, pd.Index(words))
        step_ids = np.repeat(tags, run_lengths)
        tree = _build_word_tree(counts)
        step_indices = (
            np.flatnonzero(step_ids == step) for step in range(optimizer.steps)
        )
        depth_sorted = (
            indices[tree.by_depth(outcomes[indices])] for indices in step_indices
        )
        minibatches = (
            (contexts.take(indices, axis=0), outcomes[indices])
            for indices in depth_sorted
        )
        weights = tree.fit(
            len(CONTEXT_TEMPLATES), CELLS_PER_CLASS, minibatches, optimizer
        )
        model = {
            "known": words,
            "counts": counts,
            "weights": weights.astype(np.float16),
        }
        packed = {name: [values.tobytes()] for name, values in model.items()}
        yield pa.record_batch({"shard": batches[0]["shard"][:1], **packed})

    sharded_vocab = _placed(vocabulary, classes, shards)
    partitioned = _partition_by_shard(
        sharded_vocab, _pack_tokens_by_shard(texts, "step", classes, shards), shards
    )
    schema = "shard int, known binary, counts binary, weights binary"
    return stage(partitioned.mapInArrow(train_partition, schema), "word-models")


def _sum_word_scores(
    texts: DataFrame,
    models: DataFrame,
    classes: WordClasses,
    shards: np.ndarray,
    min_broadcast_count: float,
) -> DataFrame:
    """Sum the within-class count and context score adjustments of one pass by ``row_no``."""

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch_index, batch in enumerate(batches):
            if batch_index == 0:
                known = pd.Index(unpack_runs(batch["known"], np.int64))
                counts = unpack_runs(batch["counts"], np.int64)
                tree = _build_word_tree(counts)
                weights = unpack_runs(batch["weights"], np.float16).astype(np.float32)
                weights = weights.reshape(len(CONTEXT_TEMPLATES), -1)
                # The broadcast lookup scored rare words as unknown. Correct those in the vocabulary.
                corrections = np.log10(
                    np.append(0, counts * (counts < min_broadcast_count)) / SMOOTHING
                    + 1
                )
            contexts, outcomes, row_ids, run_lengths = _unpack_tokens(batch, known)
            log_probs = tree.log10_probabilities(weights, contexts, outcomes)
            token_corrections = corrections[outcomes]
            token_scores = np.stack(
                (
                    token_corrections > 0,
                    token_corrections,
                    log_probs - tree.log10_shares[outcomes],
                )
            )
            yield row_ids, np.add.reduceat(
                token_scores, counts_to_offsets(run_lengths)[:-1], axis=1
            )

    partitioned = _partition_by_shard(
        models, _pack_tokens_by_shard(texts, "row_no", classes, shards), shards
    )
    # Sort the model row first so that token batches can be streamed without buffering.
    ordered = partitioned.sortWithinPartitions(col("weights").isNull())
    return stage(
        sum_by_key_across_tasks(ordered, score_partition, "row_no", _SUM_COLUMNS),
        "word-sums",
    )
