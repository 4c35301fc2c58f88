import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from topicsieve.llm import language_model, queries
from topicsieve.llm.choice_tree import ChoiceTree, Descent
from topicsieve.llm.language_model import LanguageModel, _tokenize
from topicsieve.llm.words import GOLDEN_RATIO_64

from ..helpers import read_parquet_rows
from .brute_force import compute_unigram_scores
from .made_up import EDGE_CASE_DOCUMENTS, documents, collect_sorted_tuples

BASE_COLUMNS = ("n_tokens", "n_known", "base_score")


def test_query_has_exact_counts_and_outperforms_unigram_baseline(spark, sf_dir):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_parquet_rows(sf_dir, "documents")
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in docs]
    train_texts = [
        text for (_, text), is_held_out in zip(docs, held_out) if not is_held_out
    ]
    scores_pdf = queries.language_scores(spark, sf_dir).toPandas().sort_values("doc_id")
    expected = compute_unigram_scores(train_texts, [text for _, text in docs])
    np.testing.assert_allclose(scores_pdf[list(BASE_COLUMNS)], expected, rtol=1e-11)
    assert list(scores_pdf.held_out) == held_out
    assert set(scores_pdf.train_tokens) == {
        scores_pdf.n_tokens[~scores_pdf.held_out].sum()
    }
    held_out_totals = scores_pdf[scores_pdf.held_out].sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.1


def test_broadcast_and_join_scores_match_on_edge_case_rows(spark):
    model = LanguageModel.fit(
        documents(spark, EDGE_CASE_DOCUMENTS[4:]), steps=1, table_bits=8
    )
    texts = [text for _, text in EDGE_CASE_DOCUMENTS]
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS, "score", "rare")
    results = [
        collect_sorted_tuples(
            model.score(docs_df, broadcast_words), "doc_id", *BASE_COLUMNS, "score"
        )
        for broadcast_words in (1, 10**7)
    ]
    join_scores, broadcast_scores = (
        np.array([row[1:] for row in result]) for result in results
    )
    assert [row[0] for row in results[0]] == [
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    ]
    np.testing.assert_allclose(
        join_scores[:, :3], compute_unigram_scores(texts[4:], texts), rtol=1e-10
    )
    np.testing.assert_allclose(join_scores, broadcast_scores, rtol=1e-10)


@pytest.fixture(scope="module")
def bracketed() -> list[tuple]:
    """Return documents where each opening word determines the closing word two positions later."""
    rng = random.Random(0)

    def generate_phrase() -> str:
        return "open{0} any{1} close{0}".format(rng.randrange(4), rng.randrange(30))

    return [
        (doc_id, " ".join(generate_phrase() for _ in range(20)))
        for doc_id in range(100)
    ]


@pytest.fixture(scope="module")
def model(spark, bracketed) -> LanguageModel:
    return LanguageModel.fit(documents(spark, bracketed), table_bits=12)


def test_learns_skip_gram_features(spark, model):
    docs = [
        (0, "open1 unseen close1"),
        (1, "open1 unseen close2"),
        (2, "close1 unseen open1"),
    ]
    matched_score, mismatched_score, reversed_score = (
        row[-1] for row in collect_sorted_tuples(model.score(documents(spark, docs)))
    )
    assert matched_score > mismatched_score + 0.3 and matched_score > reversed_score + 2


def test_conditional_probabilities_sum_to_one_minus_unseen_word_mass(model, bracketed):
    train_words = " ".join(text for _, text in bracketed).split()
    counts = {word: train_words.count(word) for word in set(train_words)} | {
        "": len(bracketed)
    }
    tokens = _tokenize([f"open1 any2 {word}".encode() for word in counts])
    log10_factors = model.max_ent.log10_factors(tokens)[tokens.bounds[:-1] + 2]
    assert 0.99 < 10**log10_factors @ (np.array(list(counts.values())) + 0.1) <= 1


def test_partitioning_does_not_change_the_model(spark, model, bracketed):
    repartitioned_model = LanguageModel.fit(
        documents(spark, bracketed).repartition(3), table_bits=12
    )
    np.testing.assert_allclose(
        repartitioned_model.max_ent.weights, model.max_ent.weights, atol=1e-4
    )


def test_fit_and_score_handle_empty_input(spark):
    model = LanguageModel.fit(documents(spark, []), steps=1, table_bits=8)
    assert model.score(documents(spark, [])).isEmpty()
    (row,) = collect_sorted_tuples(model.score(documents(spark, [(1, "a b")])))
    assert row == pytest.approx((1, 3, 0, 0, 0), abs=1e-6)


def test_rare_words_are_modelled_as_context_and_target(spark):
    # Synthetic corpus: 2,100 frequent words, plus pairs of rarer words that all share a prefix.
    frequent_text = " ".join(f"common{n}" for n in range(2100))
    train_texts = [frequent_text] * 41 + [
        f"rarely{n} rareness{n}" for n in range(50)
    ] * 40
    model = LanguageModel.fit(documents(spark, list(enumerate(train_texts))))
    test_texts = ["rarely1 rareness1", "rarely1 rareness2", "rarely2 rareness1"]
    scored_df = model.score(documents(spark, list(enumerate(test_texts))))
    seen_row, *swapped_rows = collect_sorted_tuples(
        scored_df, "doc_id", "base_score", "score"
    )
    for row in swapped_rows:
        assert row[1] == pytest.approx(seen_row[1]) and row[2] < seen_row[2] - 1


def test_classes_and_weights_scale_with_corpus_size(
    spark, model, bracketed, monkeypatch
):
    monkeypatch.setattr(language_model, "TOKENS_PER_CLASS", 400)
    extra_docs = [
        (n, " ".join(f"word{n}x{k}" for k in range(100))) for n in range(100, 200)
    ]
    larger_model = LanguageModel.fit(documents(spark, bracketed + extra_docs))
    n_shards = [
        sum(df.count() for df in fitted_model.word_models)
        for fitted_model in (model, larger_model)
    ]
    assert n_shards[1] > 1.5 * n_shards[0]
    assert larger_model.max_ent.weights.shape[1] > 100 * larger_model.n_tokens**0.5


def test_scoring_does_not_explode_documents_by_class(
    spark, model, bracketed, monkeypatch
):
    row_counters = []
    original_map_in_arrow = DataFrame.mapInArrow

    def map_in_arrow_spy(df, func, schema):
        row_counters.append(row_counter := spark.sparkContext.accumulator(0))

        def count_output_rows(batches):
            for batch in func(batches):
                row_counter.add(len(batch))
                yield batch

        return original_map_in_arrow(df, count_output_rows, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", map_in_arrow_spy)
    assert model.score(documents(spark, bracketed * 5)).count() == 500
    assert max(row_counter.value for row_counter in row_counters) == 500


def test_rare_words_are_counted_without_staging_array_columns(
    spark, model, bracketed, monkeypatch
):
    staged_dtypes = []
    original_stage = language_model.stage

    def stage_spy(df, purpose):
        staged_dtypes.extend(dtype for _, dtype in df.dtypes)
        return original_stage(df, purpose)

    monkeypatch.setattr(language_model, "stage", stage_spy)
    actual = collect_sorted_tuples(
        model.score(documents(spark, bracketed), broadcast_words=1),
        "doc_id",
        *BASE_COLUMNS,
    )
    texts = [text for _, text in bracketed]
    np.testing.assert_allclose(
        np.array(actual)[:, 1:], compute_unigram_scores(texts, texts), rtol=1e-11
    )
    assert staged_dtypes and not any(
        dtype.startswith("array") for dtype in staged_dtypes
    )


@pytest.mark.parametrize("n_edges", [0, 1, 2, 7, 8, 100])
def test_word_on_class_boundary_is_assigned_to_upper_class(n_edges):
    prefixes = np.arange(2 * n_edges + 2)
    classes = language_model.WordClasses(prefixes[1:-1:2] << 30, None, None)
    class_ids = classes.of(np.zeros(len(prefixes), np.uint64), prefixes)
    assert list(class_ids) == [min((prefix + 1) // 2, n_edges) for prefix in prefixes]


@pytest.mark.parametrize("size", [1, 2, 3, 40_000])
def test_tree_probabilities_sum_to_one_in_any_context(size):
    rng = np.random.default_rng(size)
    tree = ChoiceTree(rng.zipf(2, size) + 0.1)
    outcomes = np.arange(size)
    contexts = np.tile(rng.integers(2**32, size=4, dtype=np.uint32), (size, 1))
    weights = tree.zero_weights(4, 100)
    untrained_log_probs = tree.log10_probabilities(weights, contexts, outcomes)
    np.testing.assert_allclose(untrained_log_probs, tree.log10_shares, atol=1e-5)
    weights += rng.normal(size=weights.shape)
    assert (
        10 ** tree.log10_probabilities(weights, contexts, outcomes)
    ).sum() == pytest.approx(1)


def test_contexts_do_not_cross_document_boundaries():
    tokens = _tokenize([b"", b"a", b"", b"a b c d e", b"f g"])
    expected = np.full((len(tokens.hashes), 3), GOLDEN_RATIO_64)
    for token_idx, doc_idx in enumerate(tokens.owners):
        preceding_hashes = tokens.hashes[tokens.bounds[doc_idx] : token_idx][::-1][:3]
        expected[token_idx, : len(preceding_hashes)] = preceding_hashes
    assert (language_model._hash_contexts(tokens)[:, [0, 2, 3]] == expected >> 32).all()
    for token_indices in (np.arange(0), np.arange(0, 13, 2), np.arange(1, 13, 3)):
        actual = language_model._hash_contexts(tokens, token_indices)
        assert (actual[:, [0, 2, 3]] == expected[token_indices] >> 32).all()


def test_each_token_is_looked_up_in_at_most_one_pass(model, bracketed, monkeypatch):
    classes = model.max_ent.classes
    tokens = _tokenize([text.encode() for _, text in bracketed])
    _, class_ids = classes.events(tokens)
    lookup_sizes = []
    original_lookup = language_model.WordClasses._of_spellings

    def lookup_spy(classes, spellings):
        lookup_sizes.append(len(spellings))
        return original_lookup(classes, spellings)

    monkeypatch.setattr(language_model.WordClasses, "_of_spellings", lookup_spy)
    selection_counts = np.zeros(len(class_ids), int)
    for shards in classes.turns(3):
        token_indices, token_shards = classes.in_turn(tokens, shards)
        assert (token_shards == shards[class_ids[token_indices]]).all()
        selection_counts[token_indices] += 1
    assert (
        selection_counts.any()
        and (selection_counts == classes.has_choice[class_ids]).all()
    )
    assert sum(lookup_sizes) <= len(class_ids)


def test_packed_token_uses_twenty_bytes_and_preserves_hash_buckets(spark):
    text = " ".join(f"word{n}" for n in range(500)).encode()
    texts_df = spark.createDataFrame([(7, text)], "tag long, text binary")
    single_class = language_model.WordClasses(
        np.arange(0), np.ones(1), np.ones(1, bool)
    )
    packed_table = language_model._pack_tokens_by_shard(
        texts_df, "tag", single_class, np.arange(1)
    ).toArrow()
    (row,) = packed_table.drop_columns(["shard", "tags", "lengths"]).to_pylist()
    assert sum(map(len, row.values())) == 20 * 501
    original_contexts = language_model._hash_contexts(_tokenize([text]))
    unpacked_contexts, *_ = language_model._unpack_tokens(packed_table, pd.Index([0]))
    buckets = (
        np.array([original_contexts, unpacked_contexts], np.int64)
        * language_model.CELLS_PER_CLASS
        >> 32
    )
    assert (buckets[0] == buckets[1]).all()


def test_class_weights_update_without_collecting_the_gradient(
    spark, model, monkeypatch
):
    classes = model.max_ent.classes
    tree = model.max_ent.tree
    optimizer = Descent(steps=4, learning_rate=0.5, prior=4.0)
    text = b"open1 any2 close1"
    actual, expected = np.ones((2, 2, 4, 2**17 + 5), np.float32)
    error_sums = np.zeros((*expected[0].shape, 2), np.float32)
    tree.add_errors(error_sums, expected[0], *classes.events(_tokenize([text])))
    optimizer.move(*expected, error_sums)
    monkeypatch.setattr(
        DataFrame, "collect", lambda _: pytest.fail("collected a whole table")
    )
    texts_df = spark.createDataFrame([(text,)], "text binary")
    class_model = language_model.MaxEntClassModel(classes, tree, actual[0])
    language_model._update_class_weights(texts_df, class_model, actual[1], optimizer)
    assert (actual == expected).all()
