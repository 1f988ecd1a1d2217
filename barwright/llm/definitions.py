"""Reference implementations of the deduplication jobs in plain DuckDB SQL, not built to scale.

These queries compare words, lines and bytes directly, without hashing or candidate filtering. The
tests check the jobs' output against them.
"""

_TEXTS_SQL = """
    SELECT doc_id, max(coalesce(text, '')) AS text
    FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = rf"""
    WITH RECURSIVE texts AS ({_TEXTS_SQL}),
    split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM texts
    ),
    words AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM split
    ),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
        FROM words
        WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place = 0 OR place + 5 <= n
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id AS here, b.doc_id AS there
        FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM texts
        UNION
        SELECT doc_id, there FROM reached JOIN links ON other = here
    )
    SELECT
        doc_id,
        (SELECT count(*) FROM shingles WHERE shingles.doc_id = texts.doc_id) AS n_shingles,
        (SELECT min(other) FROM reached WHERE reached.doc_id = texts.doc_id) AS component_id
    FROM texts
"""

REPEATED_SUBSTRINGS_SQL = f"""
    WITH texts AS (SELECT doc_id, encode(text) AS bytes FROM ({_TEXTS_SQL})),
    repeats AS (
        SELECT doc_id, place
        FROM (SELECT *, unnest(range(octet_length(bytes) - 49)) AS place FROM texts)
        QUALIFY doc_id > min(doc_id) OVER (PARTITION BY bytes[place + 1 : place + 50])
    ),
    covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeats),
    removed AS (
        SELECT doc_id, count(*) AS n_removed, count(DISTINCT span) AS n_spans
        FROM (
            SELECT doc_id, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS span
            FROM covered
        )
        GROUP BY doc_id
    ),
    kept AS (
        SELECT doc_id, string_agg(hex(bytes[place + 1 : place + 1]), '' ORDER BY place) AS digits
        FROM (SELECT *, unnest(range(octet_length(bytes))) AS place FROM texts)
        ANTI JOIN covered USING (doc_id, place)
        GROUP BY doc_id
    )
    SELECT
        doc_id,
        octet_length(bytes) AS n_bytes,
        coalesce(n_removed, 0) AS n_removed,
        coalesce(n_spans, 0) AS n_spans,
        sha256(unhex(coalesce(digits, ''))) AS kept_sha256
    FROM texts LEFT JOIN removed USING (doc_id) LEFT JOIN kept USING (doc_id)
"""

# Assumes unique, non-null ids. The job orders rows with duplicate or null ids by a Spark hash.
REPEATED_LINES_SQL = r"""
    WITH lines AS (
        SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
    ),
    filled AS (
        SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
        FROM lines WHERE content != ''
    ),
    windows AS (
        SELECT
            doc_id, number, row_number() OVER down AS place, lead(number, 2) OVER down AS last,
            [content, lead(content) OVER down, lead(content, 2) OVER down] AS contents
        FROM filled
        WINDOW down AS (PARTITION BY doc_id ORDER BY number)
        QUALIFY last IS NOT NULL
    ),
    repeats AS (
        FROM windows QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, place) > 1
    ),
    openings AS (
        SELECT *, place - lag(place, 1, -9) OVER (PARTITION BY doc_id ORDER BY place) > 3 AS opens
        FROM repeats
    ),
    spans AS (
        SELECT doc_id, min(number) AS first, max(last) AS last
        FROM (
            SELECT *, count_if(opens) OVER (PARTITION BY doc_id ORDER BY place) AS span
            FROM openings
        )
        GROUP BY doc_id, span
    ),
    removed AS (
        SELECT doc_id, sum(last - first + 1)::BIGINT AS n_removed_lines, count(*) AS n_spans
        FROM spans GROUP BY doc_id
    ),
    kept AS (
        SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
        FROM lines ANTI JOIN spans ON lines.doc_id = spans.doc_id AND number BETWEEN first AND last
        GROUP BY doc_id
    )
    SELECT
        doc_id,
        if(text IS NULL, NULL, coalesce(rest, '')) AS text,
        coalesce(n_removed_lines, 0) AS n_removed_lines,
        coalesce(n_spans, 0) AS n_spans
    FROM documents LEFT JOIN removed USING (doc_id) LEFT JOIN kept USING (doc_id)
"""
