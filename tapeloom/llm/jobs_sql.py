"""DuckDB reference queries for the jobs in ``jobs``, covering the results that can be expressed in SQL."""

from tapeloom.llm.words import WORD_PATTERN

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = f"(SELECT doc_id, source, regexp_extract_all({_LOWER_TEXT_SQL}, '{WORD_PATTERN}') AS words FROM documents)"

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2])
    )) AS shingle
    FROM {_WORDS_SQL} WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM entries GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
),
reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = node
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(node) AS component_id,
       (SELECT count(*) FROM links WHERE one = reached.doc_id) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

# All columns of language_model_scores except the neural network's score.
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, list_reduce(
               list_transform(range(8 * len(doc_id::VARCHAR)),
                              lambda i: (ascii(substr(doc_id::VARCHAR, i // 8 + 1, 1))::BIGINT >> (i % 8)) & 1),
               lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384), 4294967295
           ).xor(4294967295) % 5 = 1 AS held_out,
           unnest(list_append(words, ' end ')) AS token
    FROM {_WORDS_SQL}
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""

# Size and target of each source in source_mix, computed by water-filling. The allocation per unit of weight is
# the maximum, over all k, left for the other sources once the k smallest (by size / weight) hit their epoch cap.
SOURCE_TARGETS_SQL = f"""
WITH sources AS (
    SELECT source, sum(len(words))::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM {_WORDS_SQL} GROUP BY source
),
levels AS (
    SELECT (2 * sum(source_size) OVER rest - 0.5 * sum(source_size) OVER ()) / sum(weight) OVER rest AS level
    FROM sources WINDOW rest AS (ORDER BY source_size / weight DESC)
)
SELECT source, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sources
"""
