"""DuckDB reference implementations of the `queries` that can be expressed in SQL. Written for clarity, not scale."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_NORMALIZED_TEXT_SQL = f"regexp_replace({_LOWER_CASE_SQL}, '[[:punct:]]', ' ', 'g')"


def _shingles_sql(table: str, key: str, text: str) -> str:
    return f"""
    SELECT DISTINCT {key}, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))])
           AS shingle
    FROM (SELECT {key}, {_WORDS_SQL.format(text)} AS words FROM {table}) WHERE len(words) > 0"""


NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

REPEATED_WORD_WINDOWS = f"""
WITH split AS (
    SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents
), positions AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start,
           unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS passage
    FROM split
), judged AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1 AS repeats
    FROM positions
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY start ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY start) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_LEAKS = f"""
WITH held AS ({_shingles_sql("documents", "doc_id", _NORMALIZED_TEXT_SQL)}
), asked AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_item_shingles
    FROM ({_shingles_sql("benchmark", "item_id", _NORMALIZED_TEXT_SQL)})
)
SELECT doc_id, item_id, count(*) AS n_shared, n_item_shingles, count(*) / n_item_shingles AS containment
FROM held JOIN asked USING (shingle)
GROUP BY doc_id, item_id, n_item_shingles HAVING 100 * count(*) >= 80 * n_item_shingles
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE sets AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM ({_shingles_sql("documents", "doc_id", _LOWER_CASE_SQL)})
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS here FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links USING (here)
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(here) AS component_id, representative_id
FROM reached
JOIN (SELECT doc_id, min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS representative_id FROM documents)
    USING (doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id)
GROUP BY doc_id, representative_id
"""
