"""Embed a text column with a pluggable model."""

import logging
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from topicsieve.functions.text import is_embeddable, strip
from topicsieve.models.base import TextModel
from topicsieve.models.hashing import HashingModel
from topicsieve.operators.arrow_blocks import to_lists
from topicsieve.operators.partitioning import spread

log = logging.getLogger(__name__)


class ConcurrencyLimiter:
    """Limits the number of concurrent calls. A timed-out call holds its slot until it finishes."""

    def __init__(self, count: int, timeout: float):
        self.free = threading.BoundedSemaphore(count)
        self.timeout = timeout

    def run(self, calls: Sequence[Callable]) -> list:
        """Return each call's result or exception, allowing ``timeout`` seconds from its own start.

        If no slot is acquired within ``timeout``, the pending calls time out without being run.
        """
        results = [TimeoutError("no answer in time")] * len(calls)
        workers = []

        def run_call(index: int, deadline: float) -> None:
            try:
                result = calls[index]()
            except Exception as error:
                result = error
            if time.monotonic() <= deadline:
                results[index] = result
            self.free.release()

        while len(workers) < len(calls) and self.free.acquire(timeout=self.timeout):
            deadline = time.monotonic() + self.timeout
            thread = threading.Thread(
                target=run_call, args=(len(workers), deadline), daemon=True
            )
            thread.start()
            workers.append((thread, deadline))
        for thread, deadline in workers:
            thread.join(deadline - time.monotonic())
        return list(results)


@dataclass(frozen=True)
class Embedder:
    """Wraps an embedding model with batching, retries, timeouts and concurrency limits.

    Each call sends at most ``batch_size`` texts and times out after ``timeout`` seconds. A text is
    tried up to ``attempts`` times, ``retry_wait`` seconds apart; then it is marked 'failed' and the
    job continues. A task has at most ``calls_per_task`` calls in flight, including hung ones, and
    ``max_tasks`` caps the tasks across the cluster, for models with limited capacity.

    Results are lazy like any DataFrame: materialize them before using them more than once.
    """

    model: TextModel = field(default_factory=HashingModel)
    batch_size: int = 50
    attempts: int = 3
    retry_wait: float = 2.0
    timeout: float = 30.0
    max_tasks: int | None = None
    calls_per_task: int = 4

    @property
    def model_name(self) -> str:
        return self.model.name

    def documents(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the stripped text's ``embedding`` and a ``status``: embedded, too_short or failed."""
        embeddable = is_embeddable(text_col)
        embedded = self._embed(df, when(embeddable, strip(text_col)))
        status = when(embeddable, col("status")).otherwise("too_short")
        return embedded.withColumn("status", status)

    def queries(self, df: DataFrame, text_col: str) -> DataFrame:
        """Like ``documents``, but embed the text unmodified. Null text is marked 'failed'."""
        return self._embed(df, col(text_col))

    def _embed(self, df: DataFrame, text: Column) -> DataFrame:
        @arrow_udf("array<float>")
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            limiter = self._slots()
            for texts in batches:
                yield self.vectors(texts.to_pylist(), limiter)

        df = df.repartition(self.max_tasks) if self.max_tasks else spread(df)
        # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in downstream filters.
        embedded = df.withColumn("embedding", embed.asNondeterministic()(text))
        status = when(col("embedding").isNull(), "failed").otherwise("embedded")
        return embedded.withColumn("status", status)

    def _slots(self) -> ConcurrencyLimiter:
        # The margin lets a model with the same timeout report its own per-text timeouts first.
        return ConcurrencyLimiter(self.calls_per_task, 1.02 * self.timeout)

    def vectors(
        self, texts: list[str | None], limiter: ConcurrencyLimiter | None = None
    ) -> pa.ListArray:
        """Embed texts within a task, returning one vector per text, or null if null or failed."""
        unique_texts = [text for text in dict.fromkeys(texts) if text is not None]
        vectors = np.full(
            (len(unique_texts) + 1, self.model.vector_length), np.nan, np.float32
        )
        limiter = limiter or self._slots()
        for start in range(0, len(unique_texts), self.batch_size):
            batch = unique_texts[start : start + self.batch_size]
            vectors[start : start + len(batch)] = self._call_with_retries(
                limiter, batch
            )
        row_by_text = {text: row for row, text in enumerate([*unique_texts, None])}
        vectors = vectors[[row_by_text[text] for text in texts]]
        return to_lists(vectors, missing=~np.isfinite(vectors).all(axis=1))

    def _call_with_retries(
        self, limiter: ConcurrencyLimiter, texts: list[str]
    ) -> np.ndarray:
        """Return one row per text, with non-finite values where all attempts failed."""
        vectors = np.full((len(texts), self.model.vector_length), np.nan, np.float32)
        pending = [np.arange(len(texts))]
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.retry_wait)
            to_retry = []
            results = limiter.run(
                [
                    partial(self._call, [texts[i] for i in indices])
                    for indices in pending
                ]
            )
            for indices, result in zip(pending, results):
                if isinstance(result, Exception):
                    # One bad text can fail the batch, so retry each text with its own deadline.
                    log.warning("embedding %d texts failed: %r", len(indices), result)
                    to_retry.extend(indices[:, None])
                else:
                    vectors[indices] = result
                    to_retry.append(indices[~np.isfinite(result).all(axis=1)])
            if not (pending := [indices for indices in to_retry if len(indices)]):
                break
        return vectors

    def _call(self, texts: list[str]) -> np.ndarray:
        embeddings = self.model.embed(texts)
        length = self.model.vector_length
        if not isinstance(embeddings, np.ndarray):
            nan_vector = [np.nan] * length
            embeddings = [
                nan_vector if vec is None or len(vec) != length else vec
                for vec in embeddings
            ]
        return np.asarray(embeddings, np.float32).reshape(len(texts), length)
