"""DuckDB reference SQL for the corpus queries, limited to the columns that can be expressed in SQL."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
grams AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS gram FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR place + 5 <= n
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.gram = b.gram AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS root FROM documents
    UNION
    SELECT other, root FROM reached JOIN links USING (doc_id) WHERE root < other
)
SELECT doc_id, min(root) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       doc_id = min(root) AS kept
FROM reached GROUP BY doc_id
"""

NEAR_DUPLICATE_VECTORS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
),
reached AS (
    SELECT vec_id, vec_id AS root FROM embeddings
    UNION
    SELECT other, root FROM reached JOIN links USING (vec_id) WHERE root < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(root) AS component_id, vec_id = min(root) AS kept
FROM reached GROUP BY vec_id
"""

# The columns of ``quality_verdicts`` that do not depend on the labels.
QUALITY_SIGNALS = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
windows AS (
    SELECT *, lead(word) OVER along AS second, lead(word, 2) OVER along AS third FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (SELECT * FROM windows QUALIFY count(third) OVER (PARTITION BY doc_id, word, second, third) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)
"""
