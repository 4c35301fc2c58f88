"""Persisted topic selections, updated incrementally as entries arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicsieve.operators.grouping import top_k
from topicsieve.operators.neighbours import SimilarityJoin
from topicsieve.operators.topic_selection import DATASET_SIZE
from topicsieve.schemas import DOCUMENT_KEY
from topicsieve.sources.table_set import TableSet

_SCHEMA = (
    "topic_id bigint, hit_rank int, generation int, entry_id bigint, collection_name string, "
    "doc_id string, distance double"
)
_HIT_KEY = ["topic_id", "generation", "entry_id"]


class SelectionTable:
    """The running top-k nearest entries for each topic.

    An entry outside the top k can never enter it later, so an update compares the topics with
    the new entries only and merges the result with the stored hits.
    """

    def __init__(self, spark: SparkSession, root: str, k: int = DATASET_SIZE):
        self.tables = TableSet(spark, root)
        self.k = k

    def read(self) -> DataFrame:
        return self.tables.read("selection", _SCHEMA)

    def update(
        self, topics: DataFrame, entries: DataFrame, generation: int = 0
    ) -> DataFrame:
        """Merge ``entries`` into the selection and return the hits that entered or left it.

        Ties are broken by lowest ``generation``, then lowest ``entry_id``; ids only need to be
        unique within a generation. Repeating an update with the same entries is a no-op.
        """
        before_df = self.read()
        similarity_join = SimilarityJoin.between(
            topics,
            entries,
            query_key=["topic_id"],
            target_key=["entry_id", *DOCUMENT_KEY],
        )
        candidates_df = similarity_join.candidates(self.k).withColumn(
            "generation", lit(generation)
        )
        merged_df = candidates_df.join(before_df, _HIT_KEY, "left_anti").unionByName(
            before_df.drop("hit_rank")
        )
        ranked_df = top_k(
            merged_df, ["topic_id"], ["distance", "generation", "entry_id"], self.k
        )
        self.tables.commit(
            replace={"selection": [self.tables.stage("selection", ranked_df)]}
        )
        after_df = self.read()

        def diff_hits(
            left_df: DataFrame, right_df: DataFrame, change_type: str
        ) -> DataFrame:
            return left_df.join(right_df, _HIT_KEY, "left_anti").select(
                "topic_id",
                *DOCUMENT_KEY,
                lit(change_type).alias("movement"),
                "hit_rank",
                "distance"
            )

        return diff_hits(after_df, before_df, "entered").unionByName(
            diff_hits(before_df, after_df, "left")
        )
