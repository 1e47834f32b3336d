"""Reference implementations of some corpus queries in DuckDB SQL, used by the tests.

The statements compare all pairs by brute force. They are written for clarity, not scale.
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS a, b.vec_id AS b
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT vec_id, b FROM reach JOIN links ON a = reached
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(reached) AS component_id,
       min(reached) = vec_id AS kept
FROM reach GROUP BY vec_id
"""

SHINGLE_COMPONENTS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 2, 2)),
        lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3]))) AS shingle
    FROM words WHERE len(w) > 0
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b, 2 * count(*) = x.size + y.size AS is_same
    FROM sized x JOIN sized y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.size, y.size
    HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id,
       (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
       min(reached) AS component_id,
       coalesce((SELECT min(b) FROM links WHERE a = doc_id AND is_same), doc_id) AS set_id
FROM reach GROUP BY doc_id
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), inked AS (
    SELECT doc_id, number,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS ink,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
           row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), runs AS (
    SELECT top.doc_id, top.number AS first_line, max(part.number) AS last_line,
           list(part.ink ORDER BY part.number) AS content
    FROM inked top, range(1, 4) lengths(n), inked part
    WHERE part.doc_id = top.doc_id AND part.place - top.place BETWEEN 0 AND n - 1
    GROUP BY top.doc_id, top.number, n
    HAVING count(*) = n AND (n = 3 OR sum(part.words) >= 50)
), later AS (
    FROM runs QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
), judged AS (
    SELECT *, EXISTS (
        FROM later WHERE later.doc_id = lines.doc_id AND number BETWEEN first_line AND last_line
    ) AS goes
    FROM lines
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '')
       END AS text,
       coalesce(list(number::INT ORDER BY number) FILTER (goes), []) AS removed_lines,
       count(*) FILTER (goes) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
