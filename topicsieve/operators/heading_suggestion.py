"""Suggest subject headings for unlabelled entries based on similar entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
)

from topicsieve.functions.arrays import empty_if_null
from topicsieve.functions.metadata import headings
from topicsieve.functions.qa import is_held_out
from topicsieve.functions.vectors import l2_normalize
from topicsieve.operators.grouping import top_k
from topicsieve.operators.kmeans import fit_cells
from topicsieve.operators.neighbours import filter_valid_vectors, with_nearest
from topicsieve.operators.partitioning import spread
from topicsieve.sources.scratch import materialize


def labelled_vectors(entries: DataFrame) -> DataFrame:
    """Materialize the valid vectors with ``headings``, ``held_out`` and ``trains`` columns.

    The vectors are L2-normalized so that a few with very large norms cannot dominate a model.
    """
    input_df = entries.select(
        "entry_id", "doc_id", "embedding", struct("meta.meshes").alias("meta")
    )
    labelled_df = (
        filter_valid_vectors(spread(input_df), "entry_id", "doc_id", "meta")
        .withColumns({"headings": headings(), "held_out": is_held_out("doc_id")})
        .withColumn("embedding", l2_normalize(col("embedding")))
        .withColumn("trains", (size("headings") > 0) & ~col("held_out"))
    )
    return materialize(labelled_df.drop("doc_id", "meta"), "labelled-vectors")


def suggest_headings(entries: DataFrame, n_suggestions: int = 3) -> DataFrame:
    """Return ranked heading suggestions for every entry outside the training set.

    The training vectors are clustered into cells, and each entry gets the most frequent headings
    in its nearest cell. Any remaining slots fall back to the most frequent headings overall.
    """
    group = ["vector_length"]
    cell_key = [*group, "cell_id"]
    vectors = labelled_vectors(entries)
    training_df = vectors.filter("trains")
    centroids = fit_cells(training_df, group, lambda n_rows: 2 * sqrt(n_rows))

    def assign_cells(df: DataFrame) -> DataFrame:
        nearest_df = with_nearest(
            df, centroids, 1, row_key=["entry_id"], target_id="cell_id"
        )
        return nearest_df.withColumn("cell_id", get("nearest", 0)["cell_id"])

    exploded_df = assign_cells(training_df).select(
        *cell_key, explode("headings").alias("heading")
    )
    votes_df = exploded_df.groupBy(*cell_key, "heading").agg(
        (-count("*")).alias("rarity")
    )
    votes_df = materialize(votes_df, "votes")
    sorted_headings = sort_array(collect_list(struct("rarity", "heading")))["heading"]
    cell_headings_df = (
        top_k(votes_df, cell_key, ["rarity", "heading"], n_suggestions)
        .groupBy(*cell_key)
        .agg(sorted_headings.alias("commonest"))
    )
    totals_df = votes_df.groupBy("heading").agg(F.sum("rarity").alias("rarity"))
    fallback = [
        row.heading
        for row in totals_df.orderBy("rarity", "heading").take(n_suggestions)
    ]
    suggestions = array_distinct(concat(empty_if_null("commonest"), lit(fallback)))
    return (
        assign_cells(vectors.filter(~col("trains")))
        .join(materialize(cell_headings_df, "cell-headings"), cell_key, "left")
        .select(
            "entry_id", "held_out", posexplode(F.slice(suggestions, 1, n_suggestions))
        )
        .select(
            "entry_id",
            (col("pos") + 1).alias("suggestion_rank"),
            "held_out",
            col("col").alias("heading"),
        )
    )
