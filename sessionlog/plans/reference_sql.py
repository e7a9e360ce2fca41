"""Reference SQL (DuckDB dialect) for the log jobs, used to test them.

Each constant computes one job's result over views named after the tables
(``search_log_lines``, ``doc_day_counts``). The SQL states the results with
plain running windows over whole sessions, dates or the whole table - the
straightforward definition that the distributed jobs must reproduce.
Trimming uses ``trim(x, ' ')`` because DuckDB's plain ``trim`` also strips
other white space.
"""

# Distinct lines, then parsed lines ($0 lines dropped), with the span owner of
# every line.
_PARSED = r"""
lines AS (
    SELECT file_no, line_no, first(log ORDER BY received_at, log) AS log
    FROM search_log_lines GROUP BY file_no, line_no
),
raw AS (
    SELECT file_no, line_no, log,
        regexp_extract(log, '^(QS|CARD_SEARCH_START|CARD_SEARCH_END|DOC_OPEN|SESSION_START|SESSION_END)', 1)
            AS event_type,
        regexp_extract(log, '(\d{2}\.\d{2}\.\d{4}_\d{2}:\d{2}:\d{2})', 1) AS stamp
    FROM lines WHERE NOT starts_with(log, '$0')
),
parsed AS (
    SELECT file_no, line_no, event_type,
        CAST(try_strptime(stamp, '%d.%m.%Y_%H:%M:%S') AS TIMESTAMP) AS event_time,
        CAST(try_strptime(stamp, '%d.%m.%Y_%H:%M:%S') AS DATE) AS opening_date,
        string_split(regexp_extract(log, '(\b[A-Z]+_\d+\b.*)', 1), ' ') AS document_ids,
        event_type = 'DOC_OPEN' AS is_doc_open,
        CASE event_type WHEN 'QS' THEN 'быстрый поиск' WHEN 'CARD_SEARCH_START' THEN 'поиск по карточке' END
            AS search_type,
        CASE WHEN event_type = 'QS' THEN regexp_extract(log, '\{([^}]+)\}', 1)
             WHEN event_type = 'CARD_SEARCH_START' THEN regexp_extract(log, '\$\d+\s+(.+)', 1)
             WHEN regexp_matches(log, '^\$\d+') THEN regexp_extract(log, '^\$\d+\s+(.+)', 1)
        END AS search_query,
        starts_with(log, '$') AS starts_dollar
    FROM raw
)"""

_SPANS = r"""
spans AS (
    SELECT *,
        last_value(CASE WHEN event_type IN ('QS', 'CARD_SEARCH_START') THEN line_no END IGNORE NULLS) OVER (
            PARTITION BY file_no ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
        ) AS search_line_no,
        event_type = '' AND NOT starts_dollar AND len(list_filter(document_ids, lambda x: x <> '')) > 0 AS is_result
    FROM parsed
)"""


def _explode_clean(source: str, columns: str) -> str:
    """Explode ``document_ids`` of ``source`` with ``pos``; blanks to NULL; drop NULL ids."""
    return f"""
exploded AS (
    SELECT {columns}, CAST(generate_subscripts(document_ids, 1) - 1 AS BIGINT) AS pos,
        unnest(document_ids) AS document_id
    FROM {source}
),
cleaned AS (
    SELECT * REPLACE (
        CASE WHEN trim(document_id, ' ') = '' THEN NULL ELSE document_id END AS document_id,
        CASE WHEN trim(search_type, ' ') = '' THEN NULL ELSE search_type END AS search_type,
        CASE WHEN trim(search_query, ' ') = '' THEN NULL ELSE search_query END AS search_query
    )
    FROM exploded
)"""


_RUN = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

_SESSION_FILL = f"""
filled AS (
    SELECT file_no, line_no, document_ids, is_doc_open,
        last_value(search_type IGNORE NULLS) OVER w AS search_type,
        last_value(search_query IGNORE NULLS) OVER w AS search_query,
        last_value(opening_date IGNORE NULLS) OVER w AS opening_date
    FROM parsed WINDOW w AS (PARTITION BY file_no ORDER BY line_no {_RUN})
)"""

_GLOBAL_FILL = f"""
filled AS (
    SELECT file_no, line_no, document_ids, is_doc_open,
        last_value(search_type IGNORE NULLS) OVER w AS search_type,
        last_value(search_query IGNORE NULLS) OVER w AS search_query,
        last_value(CASE WHEN is_doc_open THEN opening_date END IGNORE NULLS) OVER w AS opening_date
    FROM parsed WINDOW w AS (ORDER BY file_no, line_no {_RUN})
)"""

_GATED = f"""
gated AS (
    SELECT *,
        CASE WHEN max(CAST(is_doc_open AS INTEGER)) OVER (
            PARTITION BY opening_date ORDER BY file_no, line_no {_RUN}) = 1
        THEN opening_date END AS gated_date
    FROM parsed
)"""

_DATE_FILL = f"""
filled AS (
    SELECT file_no, line_no, document_ids, is_doc_open, gated_date AS opening_date,
        last_value(search_type IGNORE NULLS) OVER w AS search_type,
        last_value(search_query IGNORE NULLS) OVER w AS search_query
    FROM gated WINDOW w AS (PARTITION BY gated_date ORDER BY file_no, line_no {_RUN})
)"""

_LINE_FACTS = "file_no, line_no, pos, document_id, search_type, is_doc_open, search_query, opening_date"
_FACTS = "document_id, search_type, is_doc_open, search_query, opening_date"
_FILL_COLUMNS = "file_no, line_no, document_ids, is_doc_open, search_type, search_query, opening_date"

FACTS_BY_SESSION_CTE = (
    "WITH " + _PARSED + "," + _SESSION_FILL + "," + _explode_clean("filled", "file_no, line_no, is_doc_open, "
    "search_type, search_query, opening_date")
    + f", facts AS (SELECT {_LINE_FACTS} FROM cleaned WHERE document_id IS NOT NULL)"
)
FACTS_GLOBAL_CTE = (
    "WITH " + _PARSED + "," + _GLOBAL_FILL + "," + _explode_clean("filled", "file_no, line_no, is_doc_open, "
    "search_type, search_query, opening_date")
    + f", facts AS (SELECT {_LINE_FACTS} FROM cleaned WHERE document_id IS NOT NULL)"
)
FACTS_BY_DATE_CTE = (
    "WITH " + _PARSED + "," + _GATED + "," + _DATE_FILL + "," + _explode_clean("filled", "file_no, line_no, "
    "is_doc_open, search_type, search_query, opening_date")
    + f", facts AS (SELECT DISTINCT {_FACTS} FROM cleaned WHERE document_id IS NOT NULL)"
)

_ANOMALY_CLEAN = """, clean AS (
    SELECT * FROM facts
    WHERE search_type IS NOT NULL AND search_query IS NOT NULL
      AND search_type IN (SELECT search_type FROM facts WHERE is_doc_open)
)"""
_SESSION_CLEAN = """, active AS (
    SELECT file_no FROM parsed GROUP BY file_no
    HAVING bool_or(event_type = 'DOC_OPEN') AND bool_or(event_type IN ('QS', 'CARD_SEARCH_START'))
), clean AS (
    SELECT * FROM facts
    WHERE search_type IS NOT NULL AND search_query IS NOT NULL AND file_no IN (SELECT file_no FROM active)
)"""

_HITS = """SELECT count(*) AS hit_count FROM clean
WHERE document_id = 'ACC_45616' AND search_type = 'поиск по карточке' AND NOT is_doc_open"""
_DAILY = """SELECT document_id, opening_date, count(*) AS openings_count FROM clean GROUP BY ALL"""
_TOP = _DAILY + " ORDER BY openings_count DESC, document_id, opening_date NULLS LAST LIMIT 50"

PARSE_LOG_LINES_SQL = "WITH " + _PARSED + """
SELECT file_no, line_no, event_type, event_time, opening_date, document_ids, is_doc_open, search_type,
    search_query FROM parsed"""

DEDUP_LOG_LINES_SQL = """SELECT file_no, line_no, first(log ORDER BY received_at, log) AS log,
    min(received_at) AS first_received_at, count(*) AS copies
FROM search_log_lines GROUP BY file_no, line_no"""

GATED_OPEN_DATES_SQL = "WITH " + _PARSED + "," + _GATED + " SELECT file_no, line_no, opening_date, gated_date FROM gated"

FACTS_BY_DATE_SQL = FACTS_BY_DATE_CTE + " SELECT * FROM facts"
CLEAN_FACTS_BY_DATE_SQL = FACTS_BY_DATE_CTE + _ANOMALY_CLEAN + " SELECT * FROM clean"
CARD_SEARCH_HITS_SQL = FACTS_BY_DATE_CTE + _ANOMALY_CLEAN + " " + _HITS
DAILY_DOCUMENT_COUNTS_SQL = FACTS_BY_DATE_CTE + _ANOMALY_CLEAN + " " + _DAILY
TOP_DAILY_DOCUMENTS_SQL = FACTS_BY_DATE_CTE + _ANOMALY_CLEAN + " " + _TOP
FULL_DOCUMENT_RANKING_SQL = FACTS_BY_DATE_CTE + _ANOMALY_CLEAN + f""", counts AS ({_DAILY})
SELECT *, CAST(rank() OVER (ORDER BY openings_count DESC) AS BIGINT) AS rank FROM counts"""
OPENS_PER_SEARCH_TYPE_SQL = FACTS_BY_DATE_CTE + """
SELECT search_type, count(*) AS opens FROM facts WHERE is_doc_open GROUP BY search_type"""
ROWS_PER_QUERY_SQL = FACTS_BY_DATE_CTE + """
SELECT search_query, count(*) AS row_count FROM facts
WHERE search_type IN (SELECT search_type FROM facts WHERE is_doc_open) GROUP BY search_query"""
ROWS_PER_DOCUMENT_SQL = FACTS_BY_DATE_CTE + _ANOMALY_CLEAN + """
SELECT document_id, count(*) AS row_count FROM clean GROUP BY document_id"""
KEEP_SUPPORTED_QUERIES_SQL = FACTS_BY_DATE_CTE + """
SELECT * FROM facts WHERE search_query IN (
    SELECT search_query FROM facts WHERE search_query IS NOT NULL GROUP BY search_query HAVING count(*) >= 3)"""
KEEP_SUPPORTED_DOCUMENTS_SQL = FACTS_BY_DATE_CTE + _ANOMALY_CLEAN + """
SELECT * FROM clean WHERE document_id IN (
    SELECT document_id FROM clean GROUP BY document_id HAVING count(*) >= 3)"""

FACTS_GLOBAL_SQL = FACTS_GLOBAL_CTE + " SELECT * FROM facts"
CLEAN_FACTS_GLOBAL_SQL = FACTS_GLOBAL_CTE + _ANOMALY_CLEAN + " SELECT * FROM clean"
KEEP_TYPES_WITH_OPENS_SQL = FACTS_GLOBAL_CTE + """
SELECT * FROM facts WHERE search_type IN (SELECT search_type FROM facts WHERE is_doc_open)"""
SEARCH_RESULT_ROWS_SQL = FACTS_GLOBAL_CTE + " SELECT * FROM facts WHERE NOT is_doc_open"
CARD_SEARCH_HITS_GLOBAL_SQL = FACTS_GLOBAL_CTE + _ANOMALY_CLEAN + " " + _HITS
DAILY_DOCUMENT_COUNTS_GLOBAL_SQL = FACTS_GLOBAL_CTE + _ANOMALY_CLEAN + " " + _DAILY
TOP_DAILY_DOCUMENTS_GLOBAL_SQL = FACTS_GLOBAL_CTE + _ANOMALY_CLEAN + " " + _TOP

FACTS_BY_SESSION_SQL = FACTS_BY_SESSION_CTE + " SELECT * FROM facts"
CLEAN_FACTS_BY_SESSION_SQL = FACTS_BY_SESSION_CTE + _SESSION_CLEAN + " SELECT * FROM clean"
CARD_SEARCH_HITS_BY_SESSION_SQL = FACTS_BY_SESSION_CTE + _SESSION_CLEAN + " " + _HITS
DAILY_DOCUMENT_COUNTS_BY_SESSION_SQL = FACTS_BY_SESSION_CTE + _SESSION_CLEAN + " " + _DAILY
TOP_DAILY_DOCUMENTS_BY_SESSION_SQL = FACTS_BY_SESSION_CTE + _SESSION_CLEAN + " " + _TOP
DAILY_DOCUMENT_OPENS_SQL = FACTS_BY_SESSION_CTE + _SESSION_CLEAN + """
SELECT document_id, opening_date, count(*) AS opens FROM clean WHERE is_doc_open GROUP BY ALL"""
QUERY_DOCUMENT_OPENS_SQL = FACTS_BY_SESSION_CTE + _SESSION_CLEAN + """
SELECT search_type, search_query, document_id, count(*) AS opens FROM clean WHERE is_doc_open GROUP BY ALL"""
DOCUMENT_OPEN_RATE_SQL = FACTS_BY_SESSION_CTE + _SESSION_CLEAN + """
SELECT document_id, count(*) FILTER (WHERE NOT is_doc_open) AS shown, count(*) FILTER (WHERE is_doc_open) AS opens,
    CASE WHEN count(*) FILTER (WHERE NOT is_doc_open) > 0
         THEN count(*) FILTER (WHERE is_doc_open) / count(*) FILTER (WHERE NOT is_doc_open) END AS open_rate
FROM clean GROUP BY document_id"""
DISTINCT_DOCUMENTS_PER_DAY_SQL = FACTS_BY_SESSION_CTE + _SESSION_CLEAN + """
SELECT opening_date, count(DISTINCT document_id) AS documents,
    count(DISTINCT CASE WHEN is_doc_open THEN document_id END) AS opened_documents
FROM clean GROUP BY opening_date"""
DOCUMENT_FIRST_SEEN_SQL = FACTS_BY_SESSION_CTE + """, firsts AS (
    SELECT document_id, min(opening_date) AS first_date FROM facts WHERE opening_date IS NOT NULL GROUP BY ALL)
SELECT f.document_id, f.first_date, count(*) AS rows_that_day
FROM firsts f JOIN facts x ON x.document_id = f.document_id AND x.opening_date = f.first_date GROUP BY ALL"""

COMPARE_SCOPES_SQL = FACTS_BY_DATE_CTE + """, by_date AS (SELECT * FROM facts)""" + (
    FACTS_GLOBAL_CTE.replace("WITH ", ", ", 1)
    .replace("lines AS (", "lines_g AS (", 1)
    .replace("FROM lines WHERE", "FROM lines_g WHERE", 1)
    .replace("raw AS (", "raw_g AS (", 1)
    .replace("FROM raw\n", "FROM raw_g\n", 1)
    .replace("parsed AS (", "parsed_g AS (", 1)
    .replace("FROM parsed WINDOW", "FROM parsed_g WINDOW", 1)
    .replace("filled AS (", "filled_g AS (", 1)
    .replace("FROM filled\n", "FROM filled_g\n", 1)
    .replace("exploded AS (", "exploded_g AS (", 1)
    .replace("FROM exploded\n", "FROM exploded_g\n", 1)
    .replace("cleaned AS (", "cleaned_g AS (", 1)
    .replace("facts AS (SELECT", "facts_g AS (SELECT", 1)
    .replace("FROM cleaned WHERE", "FROM cleaned_g WHERE", 1)
) + """
SELECT document_id, search_type, is_doc_open, search_query, opening_date,
    count(*) FILTER (WHERE side = 1) AS by_date_rows, count(*) FILTER (WHERE side = 2) AS global_rows
FROM (SELECT document_id, search_type, is_doc_open, search_query, opening_date, 1 AS side FROM by_date
      UNION ALL
      SELECT document_id, search_type, is_doc_open, search_query, opening_date, 2 AS side FROM facts_g)
GROUP BY ALL HAVING count(*) FILTER (WHERE side = 1) <> count(*) FILTER (WHERE side = 2)"""

_BASIC = r"""WITH lines AS (
    SELECT file_no, line_no, first(log ORDER BY received_at, log) AS log FROM search_log_lines GROUP BY file_no, line_no
), basic AS (
    SELECT file_no, line_no,
        CAST(generate_subscripts(string_split(regexp_extract(log, '(\b[A-Z]+_\d+\b.*)', 1), ' '), 1) - 1 AS BIGINT)
            AS pos,
        unnest(string_split(regexp_extract(log, '(\b[A-Z]+_\d+\b.*)', 1), ' ')) AS document_id,
        regexp_extract(log, '(\d{2}\.\d{2}\.\d{4}_\d{2}:\d{2}:\d{2})', 1) AS date,
        CASE regexp_extract(log, '^(QS|CARD_SEARCH_START|CARD_SEARCH_END|DOC_OPEN|SESSION_START|SESSION_END)', 1)
            WHEN 'QS' THEN 'быстрый поиск' WHEN 'CARD_SEARCH_START' THEN 'поиск по карточке' END AS search_type,
        regexp_extract(log, '^(QS|CARD_SEARCH_START|CARD_SEARCH_END|DOC_OPEN|SESSION_START|SESSION_END)', 1)
            = 'DOC_OPEN' AS is_doc_open
    FROM lines
)"""
FACTS_BASIC_SQL = _BASIC + " SELECT * FROM basic"
CARD_SEARCH_HITS_BASIC_SQL = _BASIC + """ SELECT count(*) AS hit_count FROM basic
WHERE document_id = 'ACC_45616' AND search_type = 'поиск по карточке' AND NOT is_doc_open"""
DAILY_DOCUMENT_COUNTS_BASIC_SQL = _BASIC + """
SELECT document_id, CAST(try_strptime(date, '%d.%m.%Y_%H:%M:%S') AS DATE) AS opening_date, count(*) AS openings_count
FROM basic GROUP BY ALL"""

SESSION_SUMMARIES_SQL = r"""WITH lines AS (
    SELECT file_no, line_no, first(log ORDER BY received_at, log) AS log FROM search_log_lines GROUP BY file_no, line_no
), p AS (
    SELECT file_no, starts_with(log, '$0') AS zero,
        regexp_extract(log, '^(QS|CARD_SEARCH_START|CARD_SEARCH_END|DOC_OPEN|SESSION_START|SESSION_END)', 1) AS et,
        CAST(try_strptime(regexp_extract(log, '(\d{2}\.\d{2}\.\d{4}_\d{2}:\d{2}:\d{2})', 1), '%d.%m.%Y_%H:%M:%S')
            AS TIMESTAMP) AS t
    FROM lines
)
SELECT file_no, count(*) AS lines,
    count(*) FILTER (WHERE NOT zero AND et = 'QS') AS quick_searches,
    count(*) FILTER (WHERE NOT zero AND et = 'CARD_SEARCH_START') AS card_searches,
    count(*) FILTER (WHERE NOT zero AND et = 'DOC_OPEN') AS opens,
    min(t) FILTER (WHERE NOT zero) AS first_time, max(t) FILTER (WHERE NOT zero) AS last_time,
    coalesce(bool_or(NOT zero AND et = 'SESSION_START'), false) AS has_start,
    coalesce(bool_or(NOT zero AND et = 'SESSION_END'), false) AS has_end
FROM p GROUP BY file_no"""

_OUTCOMES = ", " + _SPANS.strip() + """, outcomes AS (
    SELECT s.file_no, s.line_no, s.search_type, s.opening_date, s.event_time AS search_time,
        coalesce((SELECT sum(len(list_filter(r.document_ids, lambda x: x <> ''))) FROM spans r
                  WHERE r.file_no = s.file_no AND r.search_line_no = s.line_no AND r.line_no <> s.line_no
                    AND r.is_result), 0) AS shown,
        (SELECT count(*) FROM spans o WHERE o.file_no = s.file_no AND o.search_line_no = s.line_no
            AND o.line_no <> s.line_no AND o.event_type = 'DOC_OPEN') AS opens,
        (SELECT arg_min(o.event_time, o.line_no) FROM spans o WHERE o.file_no = s.file_no
            AND o.search_line_no = s.line_no AND o.line_no <> s.line_no AND o.event_type = 'DOC_OPEN'
            AND o.event_time IS NOT NULL) AS first_open_time
    FROM spans s WHERE s.event_type IN ('QS', 'CARD_SEARCH_START')
)"""
SEARCH_OUTCOMES_SQL = "WITH " + _PARSED + _OUTCOMES + """
SELECT file_no, line_no, search_type, opening_date, CAST(shown AS BIGINT) AS shown, opens FROM outcomes"""
ZERO_RESULT_SEARCHES_SQL = "WITH " + _PARSED + _OUTCOMES + """
SELECT opening_date, search_type, count(*) AS searches, count(*) FILTER (WHERE shown = 0) AS zero_result
FROM outcomes GROUP BY ALL"""
ABANDONED_SEARCH_RATE_SQL = "WITH " + _PARSED + _OUTCOMES + """
SELECT opening_date, search_type, count(*) AS with_results, count(*) FILTER (WHERE opens = 0) AS abandoned,
    count(*) FILTER (WHERE opens = 0) / count(*) AS abandon_rate
FROM outcomes WHERE shown > 0 GROUP BY ALL"""
TIME_TO_FIRST_OPEN_SQL = "WITH " + _PARSED + _OUTCOMES + """
SELECT file_no, line_no, search_type, CAST(date_diff('second', search_time, first_open_time) AS BIGINT) AS seconds
FROM outcomes WHERE search_time IS NOT NULL AND first_open_time IS NOT NULL"""
OPENS_WITHOUT_SEARCH_SQL = "WITH " + _PARSED + ", " + _SPANS.strip() + """
SELECT file_no, line_no, document_ids, opening_date FROM spans
WHERE event_type = 'DOC_OPEN' AND search_line_no IS NULL"""
OPEN_RESULT_POSITION_SQL = "WITH " + _PARSED + ", " + _SPANS.strip() + f""", lists AS (
    SELECT *, last_value(CASE WHEN is_result THEN list_filter(document_ids, lambda x: x <> '') END IGNORE NULLS) OVER (
        PARTITION BY file_no, search_line_no ORDER BY line_no {_RUN}) AS shown
    FROM spans WHERE search_line_no IS NOT NULL AND line_no <> search_line_no
)
SELECT file_no, line_no, document_ids[1] AS document_id,
    CAST(CASE WHEN list_position(shown, document_ids[1]) > 0 THEN list_position(shown, document_ids[1]) END
         AS BIGINT) AS position
FROM lists WHERE event_type = 'DOC_OPEN' AND document_ids[1] <> ''"""
QUERY_REFINEMENTS_SQL = "WITH " + _PARSED + """, s AS (
    SELECT search_query AS to_query,
        lag(search_query) OVER (PARTITION BY file_no ORDER BY line_no) AS from_query
    FROM parsed WHERE event_type IN ('QS', 'CARD_SEARCH_START')
)
SELECT from_query, to_query, count(*) AS transitions FROM s
WHERE from_query IS NOT NULL AND trim(from_query, ' ') <> '' AND trim(to_query, ' ') <> ''
  AND from_query <> to_query GROUP BY ALL"""
QUERY_SEARCH_COUNTS_SQL = "WITH " + _PARSED + """
SELECT search_type, search_query, count(*) AS searches, count(DISTINCT file_no) AS sessions
FROM parsed WHERE event_type IN ('QS', 'CARD_SEARCH_START') AND trim(search_query, ' ') <> '' GROUP BY ALL"""
DAILY_SEARCH_VOLUME_SQL = "WITH " + _PARSED + """
SELECT opening_date, search_type, count(*) AS searches, count(DISTINCT file_no) AS sessions
FROM parsed WHERE event_type IN ('QS', 'CARD_SEARCH_START') GROUP BY ALL"""
HOURLY_OPEN_COUNTS_SQL = "WITH " + _PARSED + """
SELECT opening_date, CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS opens
FROM parsed WHERE event_type = 'DOC_OPEN' AND event_time IS NOT NULL GROUP BY ALL"""
REPEAT_OPENS_IN_SESSION_SQL = "WITH " + _PARSED + """, o AS (
    SELECT DISTINCT file_no, line_no, unnest(list_filter(document_ids, lambda x: x <> '')) AS document_id
    FROM parsed WHERE event_type = 'DOC_OPEN'
)
SELECT file_no, document_id, count(*) AS opens FROM o GROUP BY ALL HAVING count(*) >= 2"""
RESULT_COOCCURRENCE_PAIRS_SQL = "WITH " + _PARSED + ", " + _SPANS.strip() + """, ids AS (
    SELECT DISTINCT file_no, line_no, unnest(list_filter(document_ids, lambda x: x <> '')) AS doc
    FROM spans WHERE search_line_no IS NOT NULL AND line_no <> search_line_no AND is_result
)
SELECT a.doc AS doc_a, b.doc AS doc_b, count(*) AS lines
FROM ids a JOIN ids b ON a.file_no = b.file_no AND a.line_no = b.line_no AND a.doc < b.doc
GROUP BY ALL HAVING count(*) >= 5"""

_DISTINCT_LINES = """WITH lines AS (
    SELECT file_no, line_no, first(log ORDER BY received_at, log) AS log FROM search_log_lines GROUP BY ALL
)"""
INVALID_TIMESTAMP_LINES_SQL = _DISTINCT_LINES + r""", s AS (
    SELECT file_no, line_no,
        regexp_extract(log, '^(QS|CARD_SEARCH_START|CARD_SEARCH_END|DOC_OPEN|SESSION_START|SESSION_END)', 1)
            AS event_type,
        regexp_extract(log, '(\d{2}\.\d{2}\.\d{4}_\d{2}:\d{2}:\d{2})', 1) AS stamp_text
    FROM lines WHERE NOT starts_with(log, '$0')
)
SELECT * FROM s WHERE stamp_text <> '' AND try_strptime(stamp_text, '%d.%m.%Y_%H:%M:%S') IS NULL"""
UNPARSED_LINES_SQL = _DISTINCT_LINES + r"""
SELECT file_no, line_no, log FROM lines
WHERE regexp_extract(log, '^(QS|CARD_SEARCH_START|CARD_SEARCH_END|DOC_OPEN|SESSION_START|SESSION_END)', 1) = ''
  AND NOT regexp_matches(log, '^\$\d')
  AND len(list_filter(string_split(regexp_extract(log, '(\b[A-Z]+_\d+\b.*)', 1), ' '), lambda x: x <> '')) = 0"""
CARD_FIELD_USAGE_SQL = _DISTINCT_LINES + r"""
SELECT TRY_CAST(regexp_extract(log, '^\$(\d+)', 1) AS BIGINT) AS field_no, count(*) AS lines,
    count(*) FILTER (WHERE regexp_matches(log, '^\$\d+\s*$')) AS blank_lines
FROM lines WHERE regexp_matches(log, '^\$\d') GROUP BY ALL"""
LATE_ARRIVALS_SQL = "WITH " + _PARSED + """, d AS (
    SELECT file_no, line_no, min(received_at) AS first_received_at FROM search_log_lines GROUP BY ALL
)
SELECT p.file_no, p.line_no, p.event_time, d.first_received_at,
    CAST(floor(epoch_us(d.first_received_at) / 1e6 - epoch(p.event_time)) AS BIGINT) AS delay_seconds
FROM parsed p JOIN d USING (file_no, line_no)
WHERE p.event_time IS NOT NULL AND epoch_us(d.first_received_at) - epoch_us(p.event_time) > 86400000000"""

SESSION_SEARCH_FUNNEL_SQL = "WITH " + _PARSED + _OUTCOMES + """, summaries AS (""" + SESSION_SUMMARIES_SQL.replace(
    "WITH lines AS", "WITH lines2 AS").replace("FROM lines\n", "FROM lines2\n") + """), shown AS (
    SELECT file_no, bool_or(shown > 0) AS saw FROM outcomes GROUP BY file_no
)
SELECT CAST(s.first_time AS DATE) AS day, count(*) AS sessions,
    count(*) FILTER (WHERE quick_searches + card_searches > 0) AS searching_sessions,
    count(*) FILTER (WHERE quick_searches + card_searches > 1) AS repeat_search_sessions,
    count(*) FILTER (WHERE coalesce(saw, false)) AS result_sessions,
    count(*) FILTER (WHERE opens > 0) AS opening_sessions
FROM summaries s LEFT JOIN shown USING (file_no) GROUP BY ALL"""

# Every second of every session's activity, counted: the plainest definition of concurrency.
PEAK_CONCURRENT_SESSIONS_SQL = "WITH " + _PARSED + """, active AS (
    SELECT file_no, min(event_time) AS a, max(event_time) AS b
    FROM parsed WHERE event_type <> '' AND event_time IS NOT NULL GROUP BY file_no
), points AS (
    SELECT a AS t FROM active
    UNION SELECT unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b, INTERVAL 1 DAY)) FROM active
), at_once AS (
    SELECT t, count(*) AS n FROM points JOIN active ON a <= t AND t <= b GROUP BY t
)
SELECT CAST(t AS DATE) AS day, max(n) AS peak_sessions, CAST(arg_min(t, (-n, t)) AS TIMESTAMP) AS peak_time
FROM at_once GROUP BY 1"""
DOCUMENT_DWELL_BETWEEN_OPENS_SQL = "WITH " + _PARSED + """, events AS (
    SELECT *, lead(event_time) OVER (PARTITION BY file_no ORDER BY line_no) AS next_time
    FROM parsed WHERE event_type <> ''
), opens AS (
    SELECT unnest(list_distinct(list_filter(document_ids, lambda x: x <> ''))) AS document_id,
        date_diff('second', event_time, next_time) AS seconds
    FROM events WHERE event_type = 'DOC_OPEN' AND next_time >= event_time
)
SELECT document_id, count(*) AS opens, CAST(avg(seconds) AS DOUBLE) AS mean_seconds,
    CAST(median(seconds) AS DOUBLE) AS median_seconds
FROM opens GROUP BY document_id"""
SEARCH_RECORDS_SQL = "WITH " + _PARSED + ", " + _SPANS.strip() + """
SELECT file_no, search_line_no AS line_no,
    max(search_type) FILTER (WHERE line_no = search_line_no) AS search_type,
    max(event_time) FILTER (WHERE line_no = search_line_no) AS event_time,
    coalesce(list(search_query ORDER BY line_no) FILTER (WHERE trim(search_query, ' ') <> ''), []) AS texts,
    coalesce(flatten(list(list_filter(document_ids, lambda x: x <> '') ORDER BY line_no)
        FILTER (WHERE line_no <> search_line_no AND is_result)), []) AS shown_documents,
    coalesce(flatten(list(list_filter(document_ids, lambda x: x <> '') ORDER BY line_no)
        FILTER (WHERE line_no <> search_line_no AND event_type = 'DOC_OPEN')), []) AS opened_documents
FROM spans WHERE search_line_no IS NOT NULL GROUP BY file_no, search_line_no"""
QUERY_ZERO_RESULT_TEXTS_SQL = "WITH " + _PARSED + _OUTCOMES + """, texts AS (
    SELECT file_no, search_line_no AS line_no, arg_max(search_query, line_no) AS search_query
    FROM spans WHERE search_query IS NOT NULL GROUP BY file_no, search_line_no
), counts AS (
    SELECT search_type, search_query, count(*) AS searches, count(*) FILTER (WHERE shown = 0) AS zero_result
    FROM outcomes JOIN texts USING (file_no, line_no) WHERE trim(search_query, ' ') <> '' GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY search_type ORDER BY zero_result DESC) AS BIGINT) AS rank
FROM counts WHERE zero_result > 0"""
SEARCH_RANKING_QUALITY_SQL = OPEN_RESULT_POSITION_SQL.replace("\nSELECT file_no, line_no, document_ids[1] AS document_id,", """, positions AS (
SELECT file_no, search_line_no,""") + ")" + _OUTCOMES.replace(", " + _SPANS.strip(), "") + """, best AS (
    SELECT file_no, search_line_no AS line_no, min(position) AS best FROM positions GROUP BY ALL
)
SELECT opening_date, search_type, count(*) AS searches, count(best) AS found,
    avg(coalesce(1 / best, 0)) AS mean_reciprocal_rank
FROM outcomes LEFT JOIN best USING (file_no, line_no) WHERE shown > 0 GROUP BY ALL"""

_NORMAL_TEXT = r"trim(regexp_replace(lower(search_query), '[\x09-\x0D\x20\x{A0}]+', ' ', 'g'), ' ')"
QUERY_COMPLETIONS_SQL = "WITH " + _PARSED + f""", texts AS (
    SELECT {_NORMAL_TEXT} AS completion, count(DISTINCT file_no) AS sessions
    FROM parsed WHERE event_type = 'QS' GROUP BY 1
), begun AS (
    SELECT left(completion, n) AS prefix, completion, sessions
    FROM texts, range(1, 21) r(n) WHERE n <= length(completion)
)
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY sessions DESC, completion) AS rank, completion, sessions
FROM begun QUALIFY rank <= 10"""
DOCUMENT_SEARCH_TERMS_SQL = f"""WITH opened AS ({QUERY_DOCUMENT_OPENS_SQL}), terms AS (
    SELECT document_id, word, sum(opens) AS opens FROM (
        SELECT document_id, opens, unnest(list_distinct(regexp_extract_all(lower(search_query), '[\\p{{L}}\\p{{N}}]+'))) AS word
        FROM opened
    ) GROUP BY ALL
)
SELECT document_id, word, CAST(opens AS BIGINT) AS opens,
    opens * ln((SELECT count(DISTINCT document_id) FROM opened) / count(*) OVER (PARTITION BY word)) AS weight
FROM terms"""
TRENDING_DOCUMENTS_SQL = f"""WITH daily AS (SELECT * FROM ({DAILY_DOCUMENT_OPENS_SQL}) WHERE opening_date IS NOT NULL), rises AS (
    SELECT opening_date, document_id, opens, CAST(coalesce((
        SELECT sum(p.opens) FROM daily p
        WHERE p.document_id = d.document_id AND p.opening_date BETWEEN d.opening_date - 7 AND d.opening_date - 1
    ), 0) AS BIGINT) AS previous_opens FROM daily d
)
SELECT *, rank() OVER (PARTITION BY opening_date ORDER BY 7 * opens - previous_opens DESC) AS rank
FROM rises WHERE opening_date >= (SELECT min(opening_date) FROM daily) + 7 AND 7 * opens > previous_opens
QUALIFY rank <= 20"""
LONGEST_DAILY_SILENCE_SQL = "WITH " + _PARSED + """, times AS (
    SELECT DISTINCT event_time AS a FROM parsed WHERE event_type <> '' AND event_time IS NOT NULL
), silences AS (SELECT a, lead(a) OVER (ORDER BY a) AS b FROM times)
SELECT CAST(a AS DATE) AS day, a AS silence_start, b AS silence_end, date_diff('second', a, b) AS seconds
FROM silences WHERE b IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CAST(a AS DATE) ORDER BY b - a DESC, a) = 1"""


def _distribution(table: str, name: str, column: str) -> str:
    """Profile of one fact column."""
    counts = f"(SELECT CAST({column} AS VARCHAR) AS v, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY 1)"
    return f"""SELECT '{name}' AS fact_table, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
    (SELECT v FROM {counts} ORDER BY n DESC, v LIMIT 1) AS top_value,
    coalesce((SELECT max(n) FROM {counts}), 0) AS top_count FROM {table}"""


FACT_DISTRIBUTIONS_SQL = FACTS_BY_DATE_CTE + _ANOMALY_CLEAN + " " + " UNION ALL ".join(
    _distribution(table, name, column)
    for table, name in (("facts", "facts_by_date"), ("clean", "clean_facts_by_date"))
    for column in ("document_id", "search_type", "is_doc_open", "search_query", "opening_date")
)

# Job name -> reference SQL.
REFERENCE_SQL = {
    "parse_log_lines": PARSE_LOG_LINES_SQL,
    "dedup_log_lines": DEDUP_LOG_LINES_SQL,
    "gated_open_dates": GATED_OPEN_DATES_SQL,
    "facts_by_date": FACTS_BY_DATE_SQL,
    "clean_facts_by_date": CLEAN_FACTS_BY_DATE_SQL,
    "card_search_hits": CARD_SEARCH_HITS_SQL,
    "daily_document_counts": DAILY_DOCUMENT_COUNTS_SQL,
    "top_daily_documents": TOP_DAILY_DOCUMENTS_SQL,
    "full_document_ranking": FULL_DOCUMENT_RANKING_SQL,
    "opens_per_search_type": OPENS_PER_SEARCH_TYPE_SQL,
    "rows_per_query": ROWS_PER_QUERY_SQL,
    "rows_per_document": ROWS_PER_DOCUMENT_SQL,
    "keep_supported_queries": KEEP_SUPPORTED_QUERIES_SQL,
    "keep_supported_documents": KEEP_SUPPORTED_DOCUMENTS_SQL,
    "compare_scopes": COMPARE_SCOPES_SQL,
    "facts_global": FACTS_GLOBAL_SQL,
    "clean_facts_global": CLEAN_FACTS_GLOBAL_SQL,
    "keep_types_with_opens": KEEP_TYPES_WITH_OPENS_SQL,
    "search_result_rows": SEARCH_RESULT_ROWS_SQL,
    "card_search_hits_global": CARD_SEARCH_HITS_GLOBAL_SQL,
    "daily_document_counts_global": DAILY_DOCUMENT_COUNTS_GLOBAL_SQL,
    "top_daily_documents_global": TOP_DAILY_DOCUMENTS_GLOBAL_SQL,
    "facts_by_session": FACTS_BY_SESSION_SQL,
    "clean_facts_by_session": CLEAN_FACTS_BY_SESSION_SQL,
    "card_search_hits_by_session": CARD_SEARCH_HITS_BY_SESSION_SQL,
    "daily_document_counts_by_session": DAILY_DOCUMENT_COUNTS_BY_SESSION_SQL,
    "top_daily_documents_by_session": TOP_DAILY_DOCUMENTS_BY_SESSION_SQL,
    "daily_document_opens": DAILY_DOCUMENT_OPENS_SQL,
    "query_document_opens": QUERY_DOCUMENT_OPENS_SQL,
    "document_open_rate": DOCUMENT_OPEN_RATE_SQL,
    "distinct_documents_per_day": DISTINCT_DOCUMENTS_PER_DAY_SQL,
    "document_first_seen": DOCUMENT_FIRST_SEEN_SQL,
    "facts_basic": FACTS_BASIC_SQL,
    "card_search_hits_basic": CARD_SEARCH_HITS_BASIC_SQL,
    "daily_document_counts_basic": DAILY_DOCUMENT_COUNTS_BASIC_SQL,
    "session_summaries": SESSION_SUMMARIES_SQL,
    "search_outcomes": SEARCH_OUTCOMES_SQL,
    "zero_result_searches": ZERO_RESULT_SEARCHES_SQL,
    "abandoned_search_rate": ABANDONED_SEARCH_RATE_SQL,
    "time_to_first_open": TIME_TO_FIRST_OPEN_SQL,
    "opens_without_search": OPENS_WITHOUT_SEARCH_SQL,
    "open_result_position": OPEN_RESULT_POSITION_SQL,
    "query_refinements": QUERY_REFINEMENTS_SQL,
    "query_search_counts": QUERY_SEARCH_COUNTS_SQL,
    "daily_search_volume": DAILY_SEARCH_VOLUME_SQL,
    "hourly_open_counts": HOURLY_OPEN_COUNTS_SQL,
    "repeat_opens_in_session": REPEAT_OPENS_IN_SESSION_SQL,
    "result_cooccurrence_pairs": RESULT_COOCCURRENCE_PAIRS_SQL,
    "invalid_timestamp_lines": INVALID_TIMESTAMP_LINES_SQL,
    "unparsed_lines": UNPARSED_LINES_SQL,
    "card_field_usage": CARD_FIELD_USAGE_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "session_search_funnel": SESSION_SEARCH_FUNNEL_SQL,
    "peak_concurrent_sessions": PEAK_CONCURRENT_SESSIONS_SQL,
    "document_dwell_between_opens": DOCUMENT_DWELL_BETWEEN_OPENS_SQL,
    "search_records": SEARCH_RECORDS_SQL,
    "query_zero_result_texts": QUERY_ZERO_RESULT_TEXTS_SQL,
    "search_ranking_quality": SEARCH_RANKING_QUALITY_SQL,
    "query_completions": QUERY_COMPLETIONS_SQL,
    "document_search_terms": DOCUMENT_SEARCH_TERMS_SQL,
    "trending_documents": TRENDING_DOCUMENTS_SQL,
    "longest_daily_silence": LONGEST_DAILY_SILENCE_SQL,
    "fact_distributions": FACT_DISTRIBUTIONS_SQL,
}
