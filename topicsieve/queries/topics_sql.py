"""DuckDB SQL equivalents of the queries in ``queries.topics``."""

from topicsieve.queries.common_sql import (
    ENTRY_HEADINGS_CTE,
    CLASSIFIED_ADDS_CTE,
    answer,
    squared_distance,
    strip,
    usable,
    year,
)

_DISTANCE_EXPR = squared_distance("t.embedding", "e.embedding")
_VECTOR_CTES = f"""topic_vectors AS (FROM topics WHERE {usable("embedding")}),
entry_vectors AS (FROM collection_entries WHERE {usable("embedding")})"""
_TOPIC_ENTRY_JOIN = (
    "topic_vectors t JOIN entry_vectors e ON len(t.embedding) = len(e.embedding)"
)

RANKED_HITS_CTES = f"""{_VECTOR_CTES},
ranked AS MATERIALIZED (
    SELECT topic_id,
        (row_number() OVER (PARTITION BY topic_id ORDER BY distance, entry_id))::INT AS hit_rank,
        entry_id, distance
    FROM (SELECT topic_id, entry_id, {_DISTANCE_EXPR} AS distance FROM {_TOPIC_ENTRY_JOIN}))"""


def _build_top_k_ctes(*cutoffs: int) -> str:
    return f"""{RANKED_HITS_CTES}, selected AS (
        FROM (SELECT *, unnest({list(cutoffs)}) AS depth FROM ranked) WHERE hit_rank <= depth)"""


TOPIC_KNN = f"""WITH {RANKED_HITS_CTES}
SELECT topic_id, hit_rank, entry_id, collection_name, doc_id, distance
FROM ranked JOIN collection_entries USING (entry_id) WHERE hit_rank <= 3000"""

TOPIC_KNN_METRICS = f"""WITH {_VECTOR_CTES},
products AS (
    SELECT topic_id, entry_id, list_dot_product(a, b) AS dot,
        sqrt(list_dot_product(a, a)) * sqrt(list_dot_product(b, b)) AS norms
    FROM (SELECT topic_id, entry_id, t.embedding::DOUBLE[] AS a, e.embedding::DOUBLE[] AS b
        FROM {_TOPIC_ENTRY_JOIN})),
scored(topic_id, metric, entry_id, distance) AS (
    SELECT topic_id, 'inner_product', entry_id, round(1 - dot, 9) FROM products
    UNION ALL
    SELECT topic_id, 'cosine', entry_id, round(1 - dot / norms, 9) FROM products WHERE norms > 0)
SELECT topic_id, metric, (row_number() OVER (
    PARTITION BY topic_id, metric ORDER BY distance, entry_id))::INT AS hit_rank, entry_id, distance
FROM scored QUALIFY hit_rank <= 3000"""

TOPIC_LABELLED_SELECTION = f"""WITH {RANKED_HITS_CTES},
qualifying AS (
    SELECT entry_id, meta.question AS question, {answer("meta.final_decision")} AS decision
    FROM collection_entries WHERE decision IS NOT NULL AND {strip("meta.question")} <> ''),
reranked AS (
    SELECT topic_id, (row_number() OVER (PARTITION BY topic_id ORDER BY ranked.hit_rank))::INT
        AS hit_rank, entry_id, distance, question, decision
    FROM ranked JOIN qualifying USING (entry_id))
SELECT * FROM reranked WHERE hit_rank <= 3000"""

TOPIC_RADIUS_SELECTION = (
    f"WITH {RANKED_HITS_CTES} SELECT * FROM ranked WHERE distance <= 1"
)

TOPIC_ASSIGNMENT = f"""WITH {RANKED_HITS_CTES},
choices AS (
    SELECT entry_id, list(topic_id ORDER BY distance, topic_id) AS ids,
        list(distance ORDER BY distance) AS distances
    FROM ranked GROUP BY entry_id)
SELECT entry_id, ids[1] AS topic_id, distances[1] AS distance, ids[2] AS second_topic_id,
    distances[2] AS second_distance
FROM collection_entries LEFT JOIN choices USING (entry_id)"""

TOPIC_SELECTION_REFRESH = f"""WITH {_VECTOR_CTES}, {CLASSIFIED_ADDS_CTE},
records AS (
    SELECT false AS is_new, entry_id AS id, collection_name, doc_id, embedding FROM entry_vectors
    UNION ALL
    SELECT true, add_id, collection_name, doc_id, embedding FROM judged_adds
    WHERE outcome = 'added'),
places AS (
    SELECT *, row_number() OVER (PARTITION BY topic_id, is_new ORDER BY distance, id) AS old_rank,
        row_number() OVER (PARTITION BY topic_id ORDER BY distance, is_new, id) AS new_rank
    FROM (SELECT topic_id, is_new, id, collection_name, doc_id, {_DISTANCE_EXPR} AS distance
        FROM topic_vectors t JOIN records e ON len(t.embedding) = len(e.embedding)))
SELECT topic_id, collection_name, doc_id, if(is_new, 'entered', 'left') AS movement,
    if(is_new, new_rank, old_rank)::INT AS hit_rank, distance
FROM places WHERE if(is_new, new_rank <= 3000, old_rank <= 3000 AND new_rank > 3000)"""

TOPIC_OVERLAP = f"""WITH {_build_top_k_ctes(100, 1000, 3000)},
sets AS (SELECT depth, topic_id, list(entry_id) AS ids FROM selected GROUP BY ALL)
SELECT depth, a.topic_id AS topic_a, b.topic_id AS topic_b, len(a.ids) AS n_a, len(b.ids) AS n_b,
    len(list_intersect(a.ids, b.ids)) AS n_shared, n_shared / (n_a + n_b - n_shared) AS jaccard
FROM sets a JOIN sets b USING (depth) WHERE a.topic_id < b.topic_id"""

TOPIC_DATASET_PROFILE = f"""WITH {_build_top_k_ctes(100, 1000, 3000)},
described AS (
    SELECT entry_id, doc_id, {answer("meta.final_decision")} AS given, {year("meta.year")} AS year
    FROM collection_entries)
SELECT topic_id, depth, count(*) AS n_records, count(DISTINCT doc_id) AS n_documents,
    count(*) FILTER (given = 'yes') AS n_yes, count(*) FILTER (given = 'no') AS n_no,
    count(*) FILTER (given = 'maybe') AS n_maybe, count(*) FILTER (given IS NULL) AS n_unanswered,
    min(year) AS first_year, max(year) AS last_year, avg(distance) AS mean_distance,
    median(distance) AS median_distance, max(distance) AS max_distance
FROM selected JOIN described USING (entry_id) GROUP BY ALL"""

TOPIC_TOP_MESHES = f"""WITH {_build_top_k_ctes(3000)}, {ENTRY_HEADINGS_CTE},
counts AS (
    SELECT *, (SELECT count(*) FROM collection_entries) AS n_all
    FROM (SELECT topic_id, heading, count(*) AS n_selected
        FROM selected JOIN entry_headings USING (entry_id) GROUP BY ALL)
    JOIN (SELECT heading, count(*) AS n_corpus FROM entry_headings GROUP BY ALL) USING (heading)
    JOIN (SELECT topic_id, count(*) AS size FROM selected GROUP BY ALL) USING (topic_id))
SELECT topic_id, (row_number() OVER (PARTITION BY topic_id
        ORDER BY n_selected * n_all - n_corpus * size DESC, heading))::INT AS heading_rank,
    heading, n_selected, n_corpus, n_corpus * size / n_all AS n_expected
FROM counts QUALIFY heading_rank <= 10"""

TOPIC_COVERAGE = f"""WITH {_build_top_k_ctes(100, 1000, 3000)},
uses AS (
    SELECT depth, collection_name, entry_id, count(topic_id) AS n
    FROM (SELECT entry_id, collection_name, unnest([100, 1000, 3000]) AS depth
        FROM collection_entries)
    LEFT JOIN selected USING (entry_id, depth) GROUP BY ALL)
SELECT depth, collection_name, count(*) AS n_entries, count(*) FILTER (n = 0) AS n_unselected,
    count(*) FILTER (n = 1) AS n_once, count(*) FILTER (n > 1) AS n_shared,
    count(*) FILTER (n > 0) / count(*) AS covered_share
FROM uses GROUP BY ALL"""

TOPIC_RETRIEVAL_QUALITY = f"""WITH {_build_top_k_ctes(5, 100, 1000, 3000)}, {ENTRY_HEADINGS_CTE},
relevant AS (
    SELECT topic_id, entry_id, 1 / log2(hit_rank + 1) AS gain
    FROM ranked JOIN topics USING (topic_id) JOIN entry_headings USING (entry_id)
    WHERE heading = lower(mesh_heading)),
counts AS (
    SELECT topic_id, depth, count(*) AS n_hits, count(gain) AS n_found,
        (SELECT count(*) FROM relevant r WHERE r.topic_id = s.topic_id) AS n_relevant,
        coalesce(sum(gain), 0) AS gained
    FROM selected s JOIN topics USING (topic_id) LEFT JOIN relevant USING (topic_id, entry_id)
    WHERE mesh_heading IS NOT NULL GROUP BY s.topic_id, depth)
SELECT topic_id, depth, n_hits, n_found, n_relevant, n_found / n_hits AS hit_precision,
    n_found / nullif(n_relevant, 0) AS hit_recall,
    gained / list_sum(list_transform(range(least(depth, n_relevant)),
        lambda place: 1 / log2(place + 2))) AS ndcg
FROM counts"""

TOPIC_PREDICTION_ACCURACY = f"""WITH {_build_top_k_ctes(3000)},
pairs AS (
    SELECT topic_id, predictor, {answer("prediction")} AS predicted, {answer("decision")} AS decided
    FROM (SELECT topic_id, meta.final_decision AS decision,
            unnest(['reasoning_required_pred', 'reasoning_free_pred']) AS predictor,
            unnest([meta.reasoning_required_pred, meta.reasoning_free_pred]) AS prediction
        FROM selected JOIN collection_entries USING (entry_id))),
by_answer AS (
    SELECT topic_id, predictor, given, count(*) FILTER (predicted = decided) / count(*) AS f1
    FROM (SELECT *, unnest([predicted, decided]) AS given FROM pairs
        WHERE predicted IS NOT NULL AND decided IS NOT NULL) GROUP BY ALL)
SELECT * FROM (
    SELECT topic_id, predictor, count(predicted = decided) AS n_scored,
        avg((predicted = decided)::INT) AS accuracy FROM pairs GROUP BY ALL)
LEFT JOIN (SELECT topic_id, predictor, avg(f1) AS macro_f1 FROM by_answer GROUP BY ALL)
USING (topic_id, predictor)"""
