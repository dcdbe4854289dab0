"""DuckDB statements over the table ``documents``, against which the queries are tested."""

CROSS_SITE_LINE_DEDUP = """
WITH docs AS (
    SELECT row_number() OVER () AS row_no, *, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT row_no, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS position,
           trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM docs
), boilerplate AS (
    SELECT content FROM lines WHERE content != ''
    GROUP BY content HAVING count(DISTINCT [source]) >= 10
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY position) AS rest
    FROM lines ANTI JOIN boilerplate USING (content) GROUP BY row_no
)
SELECT doc_id,
       if(text != '', len(lines), 0)::BIGINT AS n_lines,
       (coalesce(len(lines), 0) - coalesce(n_kept, 0))::BIGINT AS n_removed,
       if(text IS NULL, NULL, coalesce(rest, '')) AS text
FROM docs LEFT JOIN kept USING (row_no)
"""
