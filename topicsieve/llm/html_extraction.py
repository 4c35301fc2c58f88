"""Main-content extraction from web pages with a recurrent block labeller (Leonhardt et al., 2020).

A bidirectional LSTM reads a page's leaves, each encoded as its tag path and hashed words, and
classifies every leaf as article content or boilerplate. No manual labels are needed: the model is
trained on sampled pages whose markup identifies the article, and on synthetic layouts filled with
sampled text.

Null or empty pages, and pages without an article, produce the text ''. Pages are processed
independently, so null ids and duplicate rows pass through, and empty input gives empty output.
Added columns overwrite existing columns of the same name. If there are no usable training pages,
the model is trained on synthetic layouts only.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from topicsieve.llm.batches import share, with_text_fields
from topicsieve.llm.html_leaves import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING,
    MAIN,
    N_CUES,
    N_FEATURES,
    NAME_FEATURES,
    Leaf,
    featurize_leaves,
    parse_leaves,
)
from topicsieve.llm.lstm import BiLstm
from topicsieve.llm.page_layouts import LayoutGenerator
from topicsieve.llm.words import counts_to_offsets

PAGES_PER_STEP = 32
NAME_DROPOUT = 0.3
# Semantic cues generalize across sites and hashed names do not, so cues start with more weight.
_FEATURE_SCALES = np.ones(N_FEATURES, np.float32)
_FEATURE_SCALES[:N_CUES], _FEATURE_SCALES[NAME_FEATURES] = 3, 0.25


def _derive_weak_labels(leaves: Sequence[Leaf]) -> list[bool] | None:
    """Return a weak label per leaf, or None if the markup does not identify an article."""
    for cue in (ARTICLE, MAIN):
        labels = [
            leaf.path & (cue | FURNITURE) == cue
            and leaf.path & (HEADER | HEADING) != HEADER
            and (cue == ARTICLE or leaf.link_share < 0.5)
            for leaf in leaves
        ]
        if any(labels):
            return labels
    return None


def _build_model_inputs(
    pages: Sequence[Sequence[Leaf]],
) -> tuple[np.ndarray, np.ndarray]:
    features = featurize_leaves(list(chain.from_iterable(pages))) * _FEATURE_SCALES
    return features, np.array([len(leaves) for leaves in pages])


def _iter_minibatches(
    examples: Sequence[tuple], rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield minibatches indefinitely, grouping pages of similar length to reduce time steps."""
    features, lengths = _build_model_inputs([leaves for leaves, _ in examples])
    labels = np.concatenate([page_labels for _, page_labels in examples])
    rows_by_page = np.split(np.arange(len(labels)), counts_to_offsets(lengths)[1:-1])
    while True:
        length_order = np.argsort(lengths * rng.uniform(1, 3, len(lengths)))
        batches = np.array_split(length_order, max(1, len(lengths) // PAGES_PER_STEP))
        for batch_idx in rng.permutation(len(batches)):
            rows = np.concatenate(
                [rows_by_page[page_idx] for page_idx in batches[batch_idx]]
            )
            inputs = features[rows]
            name_features = inputs[:, NAME_FEATURES]
            name_features *= rng.random(name_features.shape, np.float32) >= NAME_DROPOUT
            yield inputs, lengths[batches[batch_idx]], labels[rows]


@dataclass(frozen=True)
class BlockLabeller:
    network: BiLstm

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_pages: int = 400,
        max_page_bytes: int = 2**17,
        **train_kwargs,
    ) -> "BlockLabeller":
        """Train on up to ``max_pages`` distinct pages of at most ``max_page_bytes`` each."""
        candidates_df = pages.select("html", xxhash64("html").alias("ticket"))
        candidates_df = candidates_df.filter(octet_length("html") <= max_page_bytes)
        hashes_df = (
            candidates_df.select("ticket").distinct().orderBy("ticket").limit(max_pages)
        )
        sample_df = candidates_df.join(broadcast(hashes_df), "ticket").dropDuplicates(
            ["ticket"]
        )
        return cls.train(
            sorted(row.html for row in sample_df.collect()), **train_kwargs
        )

    @classmethod
    def train(
        cls,
        htmls: Sequence[str],
        layouts: int = 1200,
        n_units: int = 16,
        steps: int = 400,
        seed: int = 0,
    ) -> "BlockLabeller":
        pages = [parse_leaves(html) for html in htmls]
        examples = [
            (page, labels) for page in pages if (labels := _derive_weak_labels(page))
        ]
        generator = LayoutGenerator(
            [leaf.text for page in pages for leaf in page], seed
        )
        examples += [generator.page() for _ in range(layouts)]
        rng = np.random.default_rng(seed)
        learning_rates = np.linspace(0.03, 0.001, steps).tolist()
        network = BiLstm.random(N_FEATURES, n_units, rng)
        return cls(network.trained(_iter_minibatches(examples, rng), learning_rates))

    def main_texts(self, htmls: Sequence[str]) -> list[str]:
        pages = [parse_leaves(html) for html in htmls]
        features, lengths = _build_model_inputs(pages)
        content_masks = np.split(
            self.network.logits(features, lengths) > 0, counts_to_offsets(lengths)[1:-1]
        )
        return [
            " ".join(leaf.text for leaf in compress(*pair))
            for pair in zip(pages, content_masks)
        ]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the article blocks of each full ``html``, joined by spaces."""
        broadcast_model = share(pages.sparkSession, self)

        def extract_batch(htmls: list[bytes]) -> dict:
            return {
                "text": broadcast_model.value.main_texts(
                    [h.decode(errors="replace") for h in htmls]
                )
            }

        return with_text_fields(pages, "html", extract_batch, "text string")
