"""Brute-force reference implementations of two corpus queries in plain DuckDB SQL.

No job runs these statements; the tests use them to verify the query results.
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
),
sets AS MATERIALIZED (
    SELECT row_no, doc_id, list_distinct([
        array_to_string(words[i:i + 2], ' ') FOR i IN generate_series(1, least(len(words), greatest(len(words) - 2, 1)))
    ]) AS shingles FROM worded
),
postings AS (SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.row_no AS one, b.row_no AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached AS (
    SELECT row_no, doc_id AS reached_id FROM sets
    UNION
    SELECT other, reached_id FROM reached JOIN links ON row_no = one
)
SELECT doc_id, len(shingles) AS n_shingles, min(reached_id) AS component_id
FROM sets JOIN reached USING (row_no) GROUP BY row_no, doc_id, n_shingles
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""
