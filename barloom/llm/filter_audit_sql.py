"""DuckDB SQL version of the five-filter audit. It runs per document, so use it on small tables."""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS l(letter)
    WHERE NOT contains(filter_order, letter)),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
flagged AS MATERIALIZED (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic,
           if(len(words) < 100, 'A', '')
           || if(100 * len(list_distinct(words)) < 80 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failures
    FROM texts),
steps AS (
    SELECT *, filter_order[step] AS letter, contains(failures, letter) AS fails,
           translate(failures, left(filter_order, step - 1), '') != failures AS is_gone
    FROM flagged, orders, range(1, 6) AS s(step) WHERE length(filter_order) = 5),
counts AS (
    SELECT part, filter_order, step::INT AS step, letter,
           count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
           count(*) FILTER (fails AND NOT is_gone) AS removed,
           count(*) FILTER (fails AND is_gone) AS redundant,
           count(*) FILTER (failures = letter) AS unique_fails,
           count(*) FILTER (fails AND NOT is_gone AND is_good) AS good_lost,
           count(*) FILTER (fails AND NOT is_gone AND is_toxic) AS toxic_lost
    FROM steps GROUP BY ALL)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley,
       letter AS "filter"
FROM counts"""
