"""Brute-force DuckDB reference queries for testing the corpus jobs that have exact results."""

_LOWER_TEXT = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_TERMS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n_words
    FROM (SELECT doc_id, {_WORDS} AS w FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS shingle
    FROM words
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT source, target
    FROM (
        SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    ) JOIN sizes s ON s.doc_id = source JOIN sizes t ON t.doc_id = target
    WHERE 100 * shared >= 85 * (s.n_shingles + t.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON source = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id AS source, b.vec_id AS target
    FROM vectors a JOIN vectors b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT vec_id, target FROM reachable JOIN links ON source = reached
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE source = vec_id) AS n_links,
       min(reached) AS component_id,
       min(reached) = vec_id AS kept
FROM reachable
GROUP BY vec_id
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_TERMS} AS w FROM documents
), windows AS (
    SELECT DISTINCT item_id,
           unnest([w[n:n + 9] FOR n IN range(1, greatest(len(w) - 8, 2))]) AS terms
    FROM (SELECT item_id, {_TERMS} AS w FROM benchmark)
    WHERE len(w) > 0
), stretches AS (
    SELECT doc_id, length, unnest(range(1, len(w) - length + 2)) AS place,
           unnest([w[n:n + length - 1] FOR n IN range(1, len(w) - length + 2)]) AS terms
    FROM texts, (SELECT DISTINCT len(terms) AS length FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + length)) AS hit
    FROM stretches JOIN windows USING (terms)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

# Covers only the license scan columns derived from exact phrase matches.
LICENSE_PHRASES_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_TERMS} AS w FROM documents
), phrases (label, terms) AS (
    VALUES ('cc-by', ['cc', 'by']),
           ('gpl', ['general', 'public', 'license']),
           ('reserved', ['all', 'rights', 'reserved'])
), places AS (
    SELECT doc_id, label,
           unnest([n FOR n IN range(len(w)) IF w[n + 1:n + len(terms)] = terms]) AS place
    FROM texts, phrases
    WHERE list_has_all(w, terms)
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(w) AS n_words FROM texts) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""
