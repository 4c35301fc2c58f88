"""Text classifier that predicts a QA record's yes, no or maybe answer."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    element_at,
    lit,
    transform,
)

from topicsieve.functions.qa import ANSWERS, answer, is_held_out
from topicsieve.functions.text import tokens
from topicsieve.operators.partitioning import spread
from topicsieve.operators.qa_records import deliveries
from topicsieve.sources.scratch import materialize


def _feature_terms() -> Column:
    """Return a record's distinct tokens, prefixed by field, plus a constant bias term."""

    def prefix_tokens(field_name: str) -> Column:
        distinct_tokens = array_distinct(tokens(concat_ws("\n", field_name)))
        return transform(
            distinct_tokens, lambda token: concat(lit(f"{field_name[0]}:"), token)
        )

    field_terms = map(prefix_tokens, ("question", "contexts", "long_answer"))
    return concat(array(lit("record")), *field_terms)


def predict_decisions(
    records: DataFrame,
    regularization: float = 0.01,
    max_iterations: int = 20,
    n_features: int = 2**17,
) -> DataFrame:
    """Fit a logistic regression on labelled records outside the holdout set, then score all records.

    There is no minimum term frequency: terms are hashed into ``n_features`` weights per class.
    """
    decision = col("decision")
    examples = spread(deliveries(records)).select(
        "record_id",
        is_held_out("doc_id").alias("held_out"),
        answer("final_decision").alias("decision"),
        _feature_terms().alias("terms"),
    )
    examples = materialize(examples, "examples")
    # Declare all three classes, even if one of them is missing from the training set.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(ANSWERS)}}
    label = (array_position(lit(list(ANSWERS)), decision) - 1).alias(
        "label", metadata=label_metadata
    )
    training = examples.filter(decision.isNotNull() & ~col("held_out")).select(
        "terms", label
    )
    if training.isEmpty():
        scored = examples.withColumn("chances", lit([1 / len(ANSWERS)] * len(ANSWERS)))
    else:
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=n_features
        )
        model = LogisticRegression(
            family="multinomial",
            regParam=regularization,
            maxIter=max_iterations,
            standardization=False,
            tol=1e-4,
        ).fit(hashing_tf.transform(training))
        scored = model.transform(hashing_tf.transform(examples))
        scored = scored.withColumn("chances", vector_to_array("probability"))
    confidence = array_max("chances")
    predicted_index = array_position("chances", confidence).cast("int")
    return scored.select(
        "record_id",
        "held_out",
        "decision",
        element_at(lit(list(ANSWERS)), predicted_index).alias("predicted"),
        confidence.alias("confidence"),
    )
