"""Brute-force DuckDB SQL implementations of corpus queries, run against views named after the corpus tables."""

SIMILAR_EMBEDDINGS = """
    WITH RECURSIVE usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
        WHERE list_bool_and([COALESCE(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN v])),
    links AS (
        SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
        WHERE list_cosine_similarity(a.v, b.v) >= 0.95),
    reached AS (
        SELECT vec_id, vec_id AS other FROM embeddings
        UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other)
    SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links, min(other) AS component_id,
           vec_id = component_id AS kept
    FROM reached r GROUP BY vec_id"""

TEXTS_WITHOUT_BOILERPLATE = """
    WITH lines AS (
        SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
        FROM (
            SELECT doc_id, source, text, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
            FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))),
    judged AS (SELECT *, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 10 AS gone FROM lines),
    cleaned AS (
        SELECT doc_id, COALESCE(string_agg(line, chr(10) ORDER BY number) FILTER (WHERE NOT gone), '') AS kept,
               count(*) FILTER (WHERE gone) AS removed
        FROM judged GROUP BY doc_id, text
        QUALIFY NOT (
            bool_and(gone OR bare = '') AND strlen(text) >= 200 AND doc_id = min(doc_id) OVER (PARTITION BY text)))
    SELECT doc_id, source, COALESCE(kept, text) AS text, COALESCE(removed, 0) AS n_removed_lines
    FROM documents LEFT JOIN cleaned USING (doc_id)"""

_WORDS = r"""regexp_extract_all(
    translate(COALESCE(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 10) AS n FROM benchmark),
    windows AS (
        SELECT item, n, unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS gram
        FROM items WHERE n > 0),
    places AS (
        SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
               unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS gram
        FROM docs JOIN (SELECT DISTINCT n FROM windows) ON n <= len(words)),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS names
        FROM (SELECT doc_id, item, unnest(range(start, start + n)) AS place FROM places JOIN windows USING (gram))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, COALESCE(n_hit, 0) AS n_hit, COALESCE(n_items, 0) AS n_items,
           sha256(COALESCE(names, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""
