"""DuckDB reference SQL for the corpus queries that can be expressed in plain SQL."""

BOILERPLATE_FREE_DOCUMENTS = r"""
WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, *, count(*) OVER (PARTITION BY source) AS site_pages,
           string_split(text, chr(10)) AS parts
    FROM documents
),
lines AS (SELECT page, source, site_pages, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM pages),
recurring AS (
    SELECT source, line, true AS dropped FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY source, line HAVING count(DISTINCT page) >= 3 AND 100 * count(DISTINCT page) > max(site_pages)
),
rebuilt AS (
    SELECT page, coalesce(string_agg(l.line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '') AS kept,
           count(*) AS n_lines, count(dropped) AS n_dropped_lines
    FROM lines l LEFT JOIN recurring r ON l.line = r.line AND l.source IS NOT DISTINCT FROM r.source
    GROUP BY page
)
SELECT doc_id, kept AS text, lang, source, length(kept) AS n_chars,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM pages LEFT JOIN rebuilt USING (page)"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 100 = 0) q JOIN vectors c ON q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10"""
