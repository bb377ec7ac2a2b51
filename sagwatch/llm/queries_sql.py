"""Reference queries for the corpus jobs expressible in DuckDB, written for simplicity rather than scalability."""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BOILERPLATE_FREE_TEXTS = """
    WITH pages AS (SELECT *, lower(coalesce(source, '')) AS host, string_split(text, chr(10)) AS lines FROM documents),
    lines AS (
        SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
        FROM (SELECT doc_id, host, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pages)),
    boilerplate AS (
        SELECT host, trimmed
        FROM lines JOIN (SELECT host, count(*) AS all_pages FROM pages GROUP BY host) USING (host)
        WHERE trimmed != ''
        GROUP BY host, trimmed, all_pages
        HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) * 50 > all_pages),
    kept AS (
        SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS kept_text, count(*) AS n_kept
        FROM lines ANTI JOIN boilerplate USING (host, trimmed) GROUP BY doc_id)
    SELECT doc_id, source, if(text IS NULL, NULL, coalesce(kept_text, '')) AS text, coalesce(len(lines), 0) AS n_lines,
           coalesce(len(lines), 0) - coalesce(n_kept, 0) AS n_dropped
    FROM pages LEFT JOIN kept USING (doc_id)"""

_PLAIN_WORDS = rf"regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_STARTS = "range(1, len(words) - width + 2)"
_PASSAGES = f"[array_to_string(words[i:i + width - 1], ' ') FOR i IN {_STARTS}]"

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
    windows AS (
        SELECT item_id, unnest({_PASSAGES}) AS passage FROM items WHERE width > 0),
    passages AS (
        SELECT doc_id, width, unnest({_STARTS}) AS start, unnest({_PASSAGES}) AS passage
        FROM docs JOIN (SELECT DISTINCT width FROM items WHERE width > 0) ON width <= len(words)),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS hit_words, count(DISTINCT item_id) AS items,
               array_to_string(list_sort(list_distinct(list(item_id::varchar))), ',') AS listed
        FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
              FROM passages JOIN windows USING (passage))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(items, 0) AS n_items,
           sha256(coalesce(listed, '')) AS items_sha256, hit_words IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATES = rf"""
    WITH RECURSIVE docs AS (
        SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM docs WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS (
        SELECT one, other
        FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
              FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM docs
        UNION
        SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""
