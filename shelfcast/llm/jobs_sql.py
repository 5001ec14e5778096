"""DuckDB reference queries that reproduce the job results without sketches, trees or automata."""

BOILERPLATE_REMOVAL = """
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13) || chr(160)) AS content
    FROM (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM split)
), spread AS (
    SELECT content, content <> '' AND count(DISTINCT [source]) >= 10 AS removed
    FROM lines GROUP BY content
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (removed) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '') AS rest
    FROM lines JOIN spread USING (content) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       coalesce(rest, text) AS text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 3], ' ')
                   FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM worded WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (s) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_CONTAMINATION = r"""
WITH worded AS (
    SELECT is_item, id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(w), 13) AS width FROM worded WHERE is_item AND len(w) > 0
), runs AS (
    SELECT is_item, id, width, unnest(range(1, len(w) - width + 2)) AS first_word,
           unnest([array_to_string(w[i:i + width - 1], ' ')
                   FOR i IN range(1, len(w) - width + 2)]) AS run
    FROM worded JOIN widths ON NOT is_item OR width = least(len(w), 13)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT d.id, i.id::VARCHAR AS item,
                 unnest(range(d.first_word, d.first_word + d.width)) AS word
          FROM runs d JOIN runs i USING (run) WHERE i.is_item AND NOT d.is_item)
    GROUP BY id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(w), false) AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
"""
