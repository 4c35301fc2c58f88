"""Classify text quality by comparing compressed sizes under two Zstandard dictionaries.

The score depends only on the text, which is never truncated. Null text is treated as empty and
compresses equally well with both dictionaries. Rows are scored independently, so null ids and
duplicate rows are preserved and empty input gives empty output. Output columns replace existing
columns with the same name. With no training examples, every score is 0.5.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, row_number

from topicsieve.llm.batches import share, with_text_fields
from topicsieve.llm.supervision import Calibration, sample_labelled_examples

# Training and scoring use chunks of this size so that all parts of a text are weighted equally.
CHUNK_BYTES = 2048


def _pieces(text: bytes) -> list[bytes]:
    return [
        text[offset : offset + CHUNK_BYTES]
        for offset in range(0, len(text), CHUNK_BYTES)
    ]


@dataclass(frozen=True)
class CompressionDictionaries:
    bad: bytes
    good: bytes
    level: int

    def __getstate__(self) -> dict:
        """Exclude the compressors, which cannot be pickled. Each worker creates its own."""
        return {"bad": self.bad, "good": self.good, "level": self.level}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        dictionaries = map(zstandard.ZstdCompressionDict, (self.bad, self.good))
        return [
            zstandard.ZstdCompressor(self.level, d, write_dict_id=False)
            for d in dictionaries
        ]

    def measure(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's saving (good versus bad dictionary) and compression ratio.

        The saving is summed over chunks, because within a single frame the text's own history soon
        displaces the dictionary. It is normalized by the square root of the text length, the rate
        at which random savings grow. The ratio distinguishes ties on repetitive text from ties on
        short text. It is computed on a single frame, so it also captures repetition across chunks.
        """
        compress_bad, compress_good = (
            compressor.compress for compressor in self._compressors
        )
        savings = [
            sum(len(compress_bad(c)) - len(compress_good(c)) for c in _pieces(text))
            for text in texts
        ]
        compressed_sizes = np.array([len(compress_good(text)) for text in texts])
        lengths = np.maximum([len(text) for text in texts], compressed_sizes)
        return np.column_stack((savings / np.sqrt(lengths), compressed_sizes / lengths))


def _train_dictionary(texts: list[bytes], size: int, level: int) -> bytes:
    """Train a dictionary of about ``size`` bytes, falling back to the raw text if there is too little."""
    chunks = [chunk for text in texts for chunk in _pieces(text)]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=64, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join([b"", *texts])[:size]


@dataclass(frozen=True)
class CompressionClassifier:
    dictionaries: CompressionDictionaries
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of being high quality, and ``measures``, its input features."""
        broadcast_model = share(docs.sparkSession, self)

        def score_texts(texts: list[bytes]) -> dict:
            features = broadcast_model.value.dictionaries.measure(texts)
            scores = broadcast_model.value.calibration.probabilities(features)
            return {"score": scores, "measures": list(map(tuple, features))}

        schema = "score double, measures struct<saving: double, ratio: double>"
        return with_text_fields(docs, "text", score_texts, schema)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    training_bytes: int = 2**23,
    dictionary_bytes: int = 2**15,
    level: int = 3,
) -> CompressionClassifier:
    """Train on up to ``max_examples`` of the ``labels`` (``doc_id``, ``label``; 1 is high quality).

    Each class's dictionary is trained on every second example, up to ``training_bytes``; only those
    texts are collected to the driver. The remaining examples are used to calibrate the score.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    label_window = Window.partitionBy("label").orderBy("ticket")
    train_keys = (
        examples.select("label", "ticket", octet_length("text").alias("size"))
        .withColumn("number", row_number().over(label_window))
        .filter(f"number % 2 = 1 AND size <= {training_bytes}")
        .withColumn("so_far", F.sum("size").over(label_window))
        .filter(f"so_far <= {training_bytes}")
    )
    train_keys = broadcast(train_keys.select("ticket"))
    train_rows = sorted(examples.join(train_keys, "ticket").collect())
    texts_by_label = (
        [bytes(row.text) for row in train_rows if row.label == label]
        for label in (0, 1)
    )
    dictionaries = CompressionDictionaries(
        *(
            _train_dictionary(texts, dictionary_bytes, level)
            for texts in texts_by_label
        ),
        level,
    )

    uncalibrated = CompressionClassifier(dictionaries, Calibration(np.zeros(2), 0.0))
    holdout_df = uncalibrated.score(examples.join(train_keys, "ticket", "left_anti"))
    calibration_data = np.array(
        sorted(holdout_df.select("measures.*", "label").collect())
    ).reshape(-1, 3)
    return CompressionClassifier(
        dictionaries, Calibration.fit(calibration_data[:, :2], calibration_data[:, 2])
    )
