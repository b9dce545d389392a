"""Reference SQL for the batch jobs, written for DuckDB over the same tables.

Each constant states, in plain SQL over views named ``log_lines``,
``log_sources`` and ``word_lines``, what one job returns; the tests run both
and compare. The SQL is deliberately naive (no performance concerns) so that
it reads as a specification.

DuckDB's regex engine is RE2, which differs from Java in two ways that matter
here: ``\\s`` lacks the vertical tab and ``.`` also matches U+0085, U+2028 and
U+2029. The statements therefore spell out the whitespace class and the
characters a Java ``.`` refuses. RE2 has no backtracking, so the token-start
prefix the Spark patterns carry is not needed.
"""

from __future__ import annotations

# Whitespace of a Java regex \s: space, tab, LF, VT, FF, CR.
_WS = r"[ \t\n\x0B\f\r]+"
_NS = r"[^ \t\n\x0B\f\r]"
# A Java '.' (no DOTALL) matches anything except these line terminators.
_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_SESSION_RE = (
    rf"({_NS}+) ([0-9]+) ([0-9]+:[0-9]+:[0-9]+) ({_NS}+) ({_NS}+:) ({_NS}+) ({_NS}+) ({_NS}+) ({_NS}+) ({_NS}+) ({_NS}*)"
)
_ERROR_RE = rf"({_NS}+) ([0-9]+) ([0-9]+:[0-9]+:[0-9]+) ({_NS}+) ({_NS}+:{_DOT}*)"

LINES_CTE = """
lines AS (SELECT DISTINCT source, file_path, line_no, received_at, line FROM log_lines)
"""

SESSIONS_CTE = rf"""
s_sel AS (
  SELECT source, file_path, line_no, line FROM lines
  WHERE contains(line, 'Starting Session') AND contains(line, 'of user')
),
s_match AS (
  SELECT *, regexp_extract(regexp_replace(line, '{_WS}', ' ', 'g'), '{_SESSION_RE}', 0) AS mt FROM s_sel
),
s_tok AS (SELECT *, string_split(mt, ' ') AS tok FROM s_match),
sessions AS (
  SELECT source, file_path, line_no, tok[1] AS month, tok[2] AS day, tok[3] AS time, tok[4] AS host,
         tok[5] AS tag, tok[6] AS action, tok[8] AS session_id,
         substr(tok[11], 1, length(tok[11]) - 1) AS username
  FROM s_tok WHERE mt <> '' AND tok[11] <> ''
),
s_rejects AS (
  SELECT source, file_path, line_no, line,
         CASE WHEN mt = '' THEN 'session_no_match' ELSE 'session_empty_user' END AS reason
  FROM s_tok WHERE mt = '' OR tok[11] = ''
)
"""

ERRORS_CTE = rf"""
e_sel AS (SELECT source, file_path, line_no, line FROM lines WHERE contains(lower(line), 'error')),
e_match AS (
  SELECT *, regexp_extract(regexp_replace(line, '{_WS}', ' ', 'g'), '{_ERROR_RE}', 0) AS mt FROM e_sel
),
errors AS (
  SELECT source, file_path, line_no,
         regexp_extract(mt, '^([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) ', 1) AS month,
         regexp_extract(mt, '^([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) ', 2) AS day,
         regexp_extract(mt, '^([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) ', 3) AS time,
         regexp_extract(mt, '^([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) ', 4) AS host,
         substr(mt, length(regexp_extract(mt, '^[^ ]+ [^ ]+ [^ ]+ [^ ]+ ', 0)) + 1) AS message
  FROM e_match WHERE mt <> ''
),
e_rejects AS (SELECT source, file_path, line_no, line, 'error_no_match' AS reason FROM e_match WHERE mt = '')
"""

WORDS_CTE = """
tokens AS (
  SELECT file_path, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM word_lines
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"


LOAD_LOG_LINES_SQL = _with(LINES_CTE) + "SELECT source, file_path, line_no, received_at, line FROM lines"

EXTRACT_SESSIONS_SQL = _with(LINES_CTE, SESSIONS_CTE) + "SELECT * FROM sessions"

EXTRACT_ERRORS_SQL = _with(LINES_CTE, ERRORS_CTE) + "SELECT * FROM errors"

REJECTED_LINES_SQL = (
    _with(LINES_CTE, SESSIONS_CTE, ERRORS_CTE) + "SELECT * FROM s_rejects UNION ALL SELECT * FROM e_rejects"
)

SESSION_START_LINES_SQL = _with(LINES_CTE) + """
SELECT source, file_path, line_no, line FROM lines
WHERE contains(line, 'Starting Session') AND contains(line, 'of user')
"""

ERROR_LINES_SQL = _with(LINES_CTE) + """
SELECT source, file_path, line_no, line FROM lines WHERE contains(lower(line), 'error')
"""

LINES_CONTAINING_ALL_SQL = _with(LINES_CTE) + """
SELECT source, file_path, line_no, line FROM lines
WHERE contains(line, 'Starting') AND contains(line, 'Session') AND contains(line, 'opsbatch')
"""

LINE_COUNTS_SQL = _with(LINES_CTE) + """
SELECT r.source, count(l.line_no) AS n_lines
FROM log_sources r LEFT JOIN lines l ON l.source = r.source
GROUP BY r.source
"""

ERROR_COUNTS_SQL = _with(LINES_CTE) + """
SELECT r.source, count(l.line_no) AS n_errors
FROM log_sources r LEFT JOIN (SELECT * FROM lines WHERE contains(lower(line), 'error')) l ON l.source = r.source
GROUP BY r.source
"""

USER_SESSION_COUNTS_SQL = _with(LINES_CTE) + """
SELECT r.source, count(l.line_no) AS n_sessions
FROM log_sources r LEFT JOIN (
  SELECT * FROM lines
  WHERE contains(line, 'Starting') AND contains(line, 'Session') AND contains(line, 'opsbatch')
) l ON l.source = r.source
GROUP BY r.source
"""

USER_SESSION_COUNTS_EXACT_SQL = _with(LINES_CTE, SESSIONS_CTE) + """
SELECT r.source, count(s.line_no) AS n_sessions
FROM log_sources r LEFT JOIN (SELECT * FROM sessions WHERE username = 'opsbatch') s ON s.source = r.source
GROUP BY r.source
"""

USER_SESSION_COUNTS_MANY_SQL = _with(LINES_CTE) + """
, names AS (SELECT unnest(['opsbatch', 'an', 'Zed']) AS username)
SELECT r.source, n.username, count(l.line_no) AS n_sessions
FROM log_sources r CROSS JOIN names n
LEFT JOIN lines l
  ON l.source = r.source AND contains(l.line, 'Starting') AND contains(l.line, 'Session')
     AND contains(l.line, n.username)
GROUP BY r.source, n.username
"""

KEYWORD_LINE_COUNTS_SQL = _with(LINES_CTE) + """
, kw AS (SELECT unnest(['error', 'fail', 'warn', 'denied']) AS keyword)
SELECT r.source, k.keyword, count(l.line_no) AS n_lines
FROM log_sources r CROSS JOIN kw k
LEFT JOIN lines l ON l.source = r.source AND contains(lower(l.line), k.keyword)
GROUP BY r.source, k.keyword
"""

ERROR_SHARE_BY_SOURCE_SQL = _with(LINES_CTE) + """
SELECT r.source, r.site, count(l.line_no) AS n_lines,
       count(l.line_no) FILTER (WHERE contains(lower(l.line), 'error')) AS n_errors,
       CASE WHEN count(l.line_no) > 0
            THEN (count(l.line_no) FILTER (WHERE contains(lower(l.line), 'error')))::DOUBLE / count(l.line_no) END
         AS error_share
FROM log_sources r LEFT JOIN lines l ON l.source = r.source
GROUP BY r.source, r.site
"""

PARSE_QUALITY_REPORT_SQL = _with(LINES_CTE, SESSIONS_CTE, ERRORS_CTE) + """
SELECT r.source,
  (SELECT count(*) FROM lines x WHERE x.source = r.source) AS n_lines,
  (SELECT count(*) FROM s_sel x WHERE x.source = r.source) AS n_session_selected,
  (SELECT count(*) FROM sessions x WHERE x.source = r.source) AS n_sessions,
  (SELECT count(*) FROM s_rejects x WHERE x.source = r.source AND reason = 'session_no_match') AS n_session_no_match,
  (SELECT count(*) FROM s_rejects x WHERE x.source = r.source AND reason = 'session_empty_user')
    AS n_session_empty_user,
  (SELECT count(*) FROM e_sel x WHERE x.source = r.source) AS n_error_selected,
  (SELECT count(*) FROM errors x WHERE x.source = r.source) AS n_errors,
  (SELECT count(*) FROM e_rejects x WHERE x.source = r.source) AS n_error_no_match
FROM log_sources r
"""

LINE_COUNTS_BY_SITE_SQL = _with(LINES_CTE, SESSIONS_CTE) + """
, per_source AS (
  SELECT r.source, r.site,
    (SELECT count(*) FROM lines x WHERE x.source = r.source) AS n_lines,
    (SELECT count(*) FROM lines x WHERE x.source = r.source AND contains(lower(x.line), 'error')) AS n_errors,
    (SELECT count(*) FROM sessions x WHERE x.source = r.source) AS n_sessions
  FROM log_sources r
)
SELECT site, count(*) AS n_sources, sum(n_lines)::BIGINT AS n_lines, sum(n_errors)::BIGINT AS n_errors,
       sum(n_sessions)::BIGINT AS n_sessions
FROM per_source GROUP BY site
"""

EMPTY_SOURCES_SQL = """
SELECT source, 'no_lines' AS problem FROM log_sources
WHERE source NOT IN (SELECT DISTINCT source FROM log_lines)
UNION ALL
SELECT DISTINCT source, 'unregistered' AS problem FROM log_lines
WHERE source NOT IN (SELECT source FROM log_sources)
"""

DISTINCT_MESSAGES_PER_SOURCE_SQL = _with(LINES_CTE, SESSIONS_CTE, ERRORS_CTE) + """
SELECT r.source,
  (SELECT count(DISTINCT message) FROM errors x WHERE x.source = r.source) AS n_messages,
  (SELECT count(DISTINCT username) FROM sessions x WHERE x.source = r.source) AS n_users
FROM log_sources r
"""

UNIQUE_USERS_SQL = _with(LINES_CTE, SESSIONS_CTE) + "SELECT DISTINCT source, username FROM sessions"

SESSIONS_PER_USER_SQL = _with(LINES_CTE, SESSIONS_CTE) + """
SELECT source, username, count(*) AS n_sessions FROM sessions GROUP BY source, username
"""

SESSIONS_PER_USER_TOTAL_SQL = _with(LINES_CTE, SESSIONS_CTE) + """
SELECT username, count(*) AS n_sessions, count(DISTINCT source) AS n_sources FROM sessions GROUP BY username
"""

TOP_USERS_PER_SOURCE_SQL = _with(LINES_CTE, SESSIONS_CTE) + """
SELECT * FROM (
  SELECT source, username, count(*) AS n_sessions,
         row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, username) AS rank
  FROM sessions GROUP BY source, username
) WHERE rank <= 3
"""

USER_LISTS_SQL = _with(LINES_CTE, SESSIONS_CTE) + """
SELECT source, list_sort(list(DISTINCT username)) AS users FROM sessions GROUP BY source
"""

USER_INDEX_SQL = _with(LINES_CTE, SESSIONS_CTE) + """
SELECT source, username, row_number() OVER (PARTITION BY source ORDER BY username) - 1 AS user_index
FROM (SELECT DISTINCT source, username FROM sessions)
"""

USER_PRESENCE_SQL = _with(LINES_CTE, SESSIONS_CTE) + """
SELECT username, bool_or(source = 'sable-09') AS in_left, bool_or(source = 'nimbus-15') AS in_right
FROM sessions WHERE source IN ('sable-09', 'nimbus-15') GROUP BY username
"""

USERS_ON_BOTH_SQL = _with(LINES_CTE, SESSIONS_CTE) + """
SELECT username FROM sessions WHERE source = 'sable-09'
INTERSECT
SELECT username FROM sessions WHERE source = 'nimbus-15'
"""

USERS_ON_ONE_SQL = _with(LINES_CTE, SESSIONS_CTE) + """
(SELECT username, 'sable-09' AS source FROM sessions WHERE source = 'sable-09'
 EXCEPT SELECT username, 'sable-09' FROM sessions WHERE source = 'nimbus-15')
UNION ALL
(SELECT username, 'nimbus-15' AS source FROM sessions WHERE source = 'nimbus-15'
 EXCEPT SELECT username, 'nimbus-15' FROM sessions WHERE source = 'sable-09')
"""

USERS_ON_EXACTLY_SQL = _with(LINES_CTE, SESSIONS_CTE) + """
SELECT username, list_sort(list(DISTINCT source)) AS sources
FROM sessions GROUP BY username HAVING count(DISTINCT source) = 2
"""

USERS_BY_SOURCE_COUNT_SQL = _with(LINES_CTE, SESSIONS_CTE) + """
SELECT n_sources, count(*) AS n_users
FROM (SELECT username, count(DISTINCT source) AS n_sources FROM sessions GROUP BY username)
GROUP BY n_sources
"""

SESSION_ID_REUSE_SQL = _with(LINES_CTE, SESSIONS_CTE) + """
SELECT source, session_id, count(*) AS n_lines, count(DISTINCT username) AS n_users
FROM sessions GROUP BY source, session_id HAVING count(*) >= 2
"""

SESSION_STARTS_BY_HOUR_OF_DAY_SQL = _with(LINES_CTE, SESSIONS_CTE) + """
SELECT source, TRY_CAST(split_part(time, ':', 1) AS INTEGER) AS hour_of_day,
       count(*) AS n_sessions, count(DISTINCT username) AS n_users
FROM sessions GROUP BY ALL
"""

SOURCE_PAIR_OVERLAP_SQL = _with(LINES_CTE, SESSIONS_CTE) + """
, pairs AS (SELECT DISTINCT source, username FROM sessions)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS n_shared
FROM pairs a JOIN pairs b ON a.username = b.username AND a.source < b.source
GROUP BY a.source, b.source
"""

PSEUDONYMIZED_SESSIONS_SQL = _with(LINES_CTE, SESSIONS_CTE) + """
, idx AS (
  SELECT source, username, row_number() OVER (PARTITION BY source ORDER BY username) - 1 AS user_index
  FROM (SELECT DISTINCT source, username FROM sessions)
)
SELECT s.source, s.file_path, s.line_no, s.month, s.day, s.time, s.host, s.session_id,
       'user-' || CAST(i.user_index AS VARCHAR) AS user_ref
FROM sessions s JOIN idx i USING (source, username)
"""

TOP_ERRORS_SQL = _with(LINES_CTE, ERRORS_CTE) + """
SELECT * FROM (
  SELECT source, message, count(*) AS n_errors,
         row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, message) AS rank
  FROM errors GROUP BY source, message
) WHERE rank <= 5
"""

ERROR_MESSAGE_COUNTS_SQL = _with(LINES_CTE, ERRORS_CTE) + """
SELECT source, message, count(*) AS n_errors,
       row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, message) AS rank
FROM errors GROUP BY source, message
"""

TOP_ERRORS_GLOBAL_SQL = _with(LINES_CTE, ERRORS_CTE) + """
SELECT * FROM (
  SELECT message, count(*) AS n_errors, count(DISTINCT source) AS n_sources,
         row_number() OVER (ORDER BY count(*) DESC, message) AS rank
  FROM errors GROUP BY message
) WHERE rank <= 10
"""

ERROR_TEMPLATES_SQL = _with(LINES_CTE, ERRORS_CTE) + """
SELECT source, regexp_replace(message, '[0-9]+', '#', 'g') AS template, count(*) AS n_errors,
       count(DISTINCT message) AS n_messages, min(message) AS example
FROM errors GROUP BY ALL
"""

ERROR_COUNTS_BY_HOST_SQL = _with(LINES_CTE, ERRORS_CTE) + """
SELECT host, count(*) AS n_errors, count(DISTINCT source) AS n_sources FROM errors GROUP BY host
"""

WORD_COUNTS_SQL = _with(WORDS_CTE) + """
SELECT word, count(*) AS n FROM (SELECT unnest(toks) AS word FROM tokens) GROUP BY word
"""

TOKENIZE_LINES_SQL = _with(WORDS_CTE) + """
SELECT file_path, line_no, CAST(generate_subscripts(toks, 1) - 1 AS BIGINT) AS position, unnest(toks) AS word
FROM tokens
"""

WORD_COUNTS_TOP_K_SQL = _with(WORDS_CTE) + """
SELECT * FROM (
  SELECT word, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, word) AS rank
  FROM (SELECT unnest(toks) AS word FROM tokens) GROUP BY word
) WHERE rank <= 20
"""

LOG_WORD_COUNTS_SQL = _with(LINES_CTE) + """
, toks AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM lines
)
SELECT word, count(*) AS n FROM (SELECT unnest(toks) AS word FROM toks) GROUP BY word
"""

WORD_COUNTS_SINK_SQL = _with(WORDS_CTE) + """
SELECT '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS line
FROM (SELECT unnest(toks) AS word FROM tokens) GROUP BY word
"""

TAG_COUNTS_SQL = _with(LINES_CTE) + rf"""
, t AS (
  SELECT source, contains(lower(line), 'error') AS err,
         string_split(regexp_replace(line, '{_WS}', ' ', 'g'), ' ')[5] AS tag
  FROM lines
)
SELECT source,
       CASE WHEN tag IS NULL OR NOT ends_with(tag, ':') THEN NULL
            WHEN strpos(tag, '[') > 0 THEN substr(tag, 1, strpos(tag, '[') - 1)
            ELSE substr(tag, 1, length(tag) - 1) END AS program,
       count(*) AS n_lines, count(*) FILTER (WHERE err) AS n_errors
FROM t GROUP BY ALL
"""

HOST_MISMATCH_LINES_SQL = _with(LINES_CTE) + rf"""
, t AS (
  SELECT source, file_path, line_no,
         string_split(ltrim(regexp_replace(line, '{_WS}', ' ', 'g'), ' '), ' ') AS tok
  FROM lines
),
h AS (
  SELECT t.source, t.file_path, t.line_no, t.tok[4] AS host,
         translate(t.tok[4], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lh,
         translate(t.source, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS ls,
         translate(r.hostname, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lr
  FROM t LEFT JOIN log_sources r ON r.source = t.source
  WHERE len(t.tok) >= 5 AND t.tok[1] IN ('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec')
)
SELECT source, file_path, line_no, host FROM h
WHERE NOT (lh = ls OR starts_with(lh, ls || '.'))
  AND NOT coalesce(lh = lr OR starts_with(lh, lr || '.'), false)
"""

TWO_SOURCE_REPORT_SQL = _with(LINES_CTE, SESSIONS_CTE, ERRORS_CTE) + """
, usual AS (SELECT DISTINCT source FROM log_sources WHERE source IN ('sable-09', 'nimbus-15')),
busiest AS (
  SELECT r.source FROM (SELECT DISTINCT source FROM log_sources) r
  LEFT JOIN (SELECT source, count(*) AS n FROM log_lines GROUP BY source) x ON x.source = r.source
  ORDER BY x.n DESC NULLS LAST, r.source LIMIT 2
),
two AS (
  SELECT source FROM usual WHERE (SELECT count(*) FROM usual) = 2
  UNION ALL
  SELECT source FROM busiest WHERE (SELECT count(*) FROM usual) < 2
),
q AS (
  SELECT 'q1' AS question, r.source, NULL AS item, (SELECT count(*) FROM lines x WHERE x.source = r.source) AS value
  FROM two r
  UNION ALL
  SELECT 'q2', r.source, NULL, (SELECT count(*) FROM lines x WHERE x.source = r.source
      AND contains(x.line, 'Starting') AND contains(x.line, 'Session') AND contains(x.line, 'opsbatch'))
  FROM two r
  UNION ALL
  SELECT DISTINCT 'q3', source, username, NULL FROM sessions WHERE source IN (SELECT source FROM two)
  UNION ALL
  SELECT 'q4', source, username, count(*) FROM sessions WHERE source IN (SELECT source FROM two)
  GROUP BY source, username
  UNION ALL
  SELECT 'q5', r.source, NULL, (SELECT count(*) FROM lines x WHERE x.source = r.source
      AND contains(lower(x.line), 'error'))
  FROM two r
  UNION ALL
  SELECT 'q6', source, message, n FROM (
    SELECT source, message, count(*) AS n,
           row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, message) AS rk
    FROM errors WHERE source IN (SELECT source FROM two) GROUP BY source, message
  ) WHERE rk <= 5
  UNION ALL
  SELECT 'q7', NULL, username, NULL FROM (
    SELECT username FROM sessions WHERE source IN (SELECT source FROM two)
    GROUP BY username HAVING count(DISTINCT source) = 2)
  UNION ALL
  SELECT 'q8', source, username, NULL FROM (
    SELECT username, min(source) AS source FROM sessions WHERE source IN (SELECT source FROM two)
    GROUP BY username HAVING count(DISTINCT source) = 1)
)
SELECT question, source, item, CAST(value AS BIGINT) AS value FROM q
"""

EVENT_TIMES_CTE = r"""
st AS (
  SELECT source, file_path, line_no, received_at, line,
         regexp_extract(line,
           '^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) +([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(?: |$)',
           ['mon', 'd', 'hh', 'mi', 'ss']) AS p
  FROM lines
),
ev AS (
  SELECT source, file_path, line_no, received_at, line,
         CASE WHEN p.mon <> '' AND TRY_CAST(p.hh AS INTEGER) < 24 AND TRY_CAST(p.mi AS INTEGER) < 60
                   AND TRY_CAST(p.ss AS INTEGER) < 60
              THEN try_strptime('2026 ' || p.mon || ' ' || p.d || ' ' || p.hh || ':' || p.mi || ':' || p.ss,
                                '%Y %b %d %H:%M:%S') END AS naive_time
  FROM st
),
evt AS (SELECT *, timezone('UTC', naive_time) AS event_time FROM ev)
"""

LINE_EVENT_TIMES_SQL = _with(LINES_CTE, EVENT_TIMES_CTE) + "SELECT source, file_path, line_no, event_time FROM evt"

HOURLY_LINE_COUNTS_SQL = _with(LINES_CTE, EVENT_TIMES_CTE) + """
SELECT source, timezone('UTC', date_trunc('hour', naive_time)) AS hour, count(*) AS n_lines,
       count(*) FILTER (WHERE contains(lower(line), 'error')) AS n_errors
FROM evt GROUP BY ALL
"""

DAILY_ERROR_COUNTS_SQL = _with(LINES_CTE, EVENT_TIMES_CTE) + """
SELECT source, CAST(naive_time AS DATE) AS day, count(*) AS n_errors
FROM evt WHERE contains(lower(line), 'error') GROUP BY ALL
"""

LATE_LINES_SQL = _with(LINES_CTE, EVENT_TIMES_CTE) + """
SELECT source, file_path, line_no, event_time, received_at,
       (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM evt
WHERE received_at IS NOT NULL AND event_time IS NOT NULL
  AND epoch_us(received_at) - epoch_us(event_time) > 600000000
"""

RECEIPT_DELAY_STATS_SQL = _with(LINES_CTE, EVENT_TIMES_CTE) + """
, d AS (SELECT source, received_at, epoch_us(received_at) - epoch_us(event_time) AS us FROM evt)
SELECT r.source, count(d.us) AS n_timed, min(d.us) / 1e6 AS min_delay, max(d.us) / 1e6 AS max_delay,
       (CAST(sum(d.us) AS DOUBLE) / count(d.us)) / 1e6 AS avg_delay,
       count(*) FILTER (WHERE d.us > 600000000) AS n_late,
       count(*) FILTER (WHERE d.source IS NOT NULL AND d.received_at IS NULL) AS n_unreceived
FROM log_sources r LEFT JOIN d ON d.source = r.source
GROUP BY r.source
"""

FILE_LINE_SUMMARY_SQL = _with(LINES_CTE, EVENT_TIMES_CTE) + """
, raw AS (SELECT file_path, count(*) AS n_rows FROM log_lines GROUP BY file_path)
SELECT e.file_path, min(e.source) AS source, any_value(raw.n_rows) AS n_rows, count(*) AS n_lines,
       any_value(raw.n_rows) - count(*) AS n_repeats, max(e.line_no) AS max_line_no,
       max(e.line_no) - count(*) AS n_missing, min(e.event_time) AS first_event, max(e.event_time) AS last_event
FROM evt e JOIN raw USING (file_path)
GROUP BY e.file_path
"""

LATE_LINES_BY_FILE_SQL = _with(LINES_CTE, EVENT_TIMES_CTE) + """
, d AS (SELECT file_path, source, epoch_us(received_at) - epoch_us(event_time) AS us FROM evt)
SELECT file_path, source, count(*) AS n_lines, count(us) AS n_timed,
       count(*) FILTER (WHERE us > 600000000) AS n_late, max(us) / 1e6 AS max_delay,
       (CAST(sum(us) AS DOUBLE) / count(us)) / 1e6 AS avg_delay
FROM d GROUP BY file_path, source
"""

OUT_OF_ORDER_LINES_SQL = _with(LINES_CTE, EVENT_TIMES_CTE) + """
SELECT c.source, c.file_path, c.line_no, c.event_time,
       CAST(epoch(p.event_time) - epoch(c.event_time) AS BIGINT) AS back_seconds
FROM evt c JOIN evt p ON p.file_path = c.file_path AND p.line_no = c.line_no - 1
WHERE c.event_time IS NOT NULL AND p.event_time IS NOT NULL AND c.event_time < p.event_time
"""

SOURCE_ACTIVITY_SQL = _with(LINES_CTE, EVENT_TIMES_CTE) + """
SELECT r.source, r.hostname, r.site, count(DISTINCT e.file_path) AS n_files, count(e.line_no) AS n_lines,
       min(e.received_at) AS first_received, max(e.received_at) AS last_received,
       min(e.event_time) AS first_event, max(e.event_time) AS last_event
FROM log_sources r LEFT JOIN evt e ON e.source = r.source
GROUP BY r.source, r.hostname, r.site
"""

USER_FIRST_LAST_SEEN_SQL = _with(LINES_CTE, SESSIONS_CTE, EVENT_TIMES_CTE) + """
SELECT s.source, s.username, min(e.event_time) AS first_seen, max(e.event_time) AS last_seen,
       count(*) AS n_sessions
FROM sessions s JOIN evt e USING (file_path, line_no)
GROUP BY s.source, s.username
"""


# Query name -> reference SQL, for every job whose result SQL can state exactly.
LOGIN_DURATIONS_SQL = _with(LINES_CTE, EVENT_TIMES_CTE) + rf"""
, m AS (
  SELECT e.source, e.file_path, e.line_no, e.event_time,
         regexp_extract(l.line, 'New session ({_NS}+) of user ({_NS}+)\.', 1) AS opened,
         regexp_extract(l.line, 'New session ({_NS}+) of user ({_NS}+)\.', 2) AS username,
         regexp_extract(l.line, 'Removed session ({_NS}+)\.', 1) AS closed
  FROM evt e JOIN lines l USING (file_path, line_no) WHERE e.event_time IS NOT NULL
), n AS (
  SELECT *, CASE WHEN opened <> '' THEN opened ELSE closed END AS session_id FROM m WHERE opened <> '' OR closed <> ''
), p AS (
  SELECT *, lead(CASE WHEN opened = '' THEN event_time END)
            OVER (PARTITION BY source, session_id ORDER BY event_time, file_path, line_no) AS logout_at
  FROM n
)
SELECT source, file_path, line_no, session_id, username, event_time AS login_at, logout_at,
       CAST(epoch(logout_at) - epoch(event_time) AS BIGINT) AS duration_seconds
FROM p WHERE opened <> ''
"""

ERRORS_WITH_LAST_SESSION_SQL = _with(LINES_CTE, SESSIONS_CTE, ERRORS_CTE, EVENT_TIMES_CTE) + """
, se AS (
  SELECT s.source, s.file_path, s.line_no, s.username, e.event_time AS session_at
  FROM sessions s JOIN evt e USING (file_path, line_no) WHERE e.event_time IS NOT NULL
), er AS (SELECT r.source, r.file_path, r.line_no, r.message, e.event_time FROM errors r JOIN evt e USING (file_path, line_no)),
best AS (
  SELECT er.file_path, er.line_no,
         max(ROW(se.session_at, se.file_path, se.line_no, se.username)) AS last
  FROM er JOIN se ON er.source = se.source AND se.session_at <= er.event_time GROUP BY ALL
)
SELECT er.source, er.file_path, er.line_no, er.message, er.event_time, s.username, s.session_at,
       CAST(epoch(er.event_time) - epoch(s.session_at) AS BIGINT) AS seconds_since
FROM er LEFT JOIN best b USING (file_path, line_no)
LEFT JOIN se s ON s.file_path = b.last[2] AND s.line_no = b.last[3]
"""

WEEKLY_ERROR_CHANGES_SQL = _with(LINES_CTE, ERRORS_CTE, EVENT_TIMES_CTE) + """
, w AS (
  SELECT r.source, regexp_replace(r.message, '[0-9]+', '#', 'g') AS template,
         CAST(date_trunc('week', e.naive_time) AS DATE) AS week_start, count(*) AS n
  FROM errors r JOIN evt e USING (file_path, line_no) WHERE e.event_time IS NOT NULL GROUP BY ALL
), k AS (
  SELECT source, template, week_start FROM w
  UNION SELECT source, template, week_start + 7 FROM w WHERE week_start < (SELECT max(week_start) FROM w)
)
SELECT k.source, k.template, k.week_start, coalesce(a.n, 0) AS n_errors, coalesce(b.n, 0) AS n_before,
       a.n IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM w o WHERE o.source = k.source AND o.template = k.template AND o.week_start < k.week_start) AS is_new
FROM k LEFT JOIN w a USING (source, template, week_start)
LEFT JOIN w b ON b.source = k.source AND b.template = k.template AND b.week_start = k.week_start - 7
"""

LOGINS_AFTER_FAILURES_SQL = _with(LINES_CTE, EVENT_TIMES_CTE) + rf"""
, notices AS (
  SELECT *, regexp_extract(line, 'Accepted {_NS}+ for ({_NS}+) from ({_NS}+) port', ['u', 'a']) AS ok,
         regexp_extract(line, 'Failed {_NS}+ for (?:invalid user )?({_NS}+) from ({_NS}+) port', ['u', 'a']) AS bad
  FROM evt WHERE event_time IS NOT NULL
),
attempts AS (
  SELECT source, file_path, line_no, event_time, ok.u <> '' AS accepted,
         CASE WHEN ok.u <> '' THEN ok.u ELSE bad.u END AS username,
         CASE WHEN ok.u <> '' THEN ok.a ELSE bad.a END AS address
  FROM notices WHERE ok.u <> '' OR bad.u <> ''
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE accepted) OVER (
    PARTITION BY username ORDER BY event_time, file_path, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) AS earlier_logins FROM attempts
)
SELECT max(source) FILTER (WHERE accepted), max(file_path) FILTER (WHERE accepted), max(line_no) FILTER (WHERE accepted),
       username, max(address) FILTER (WHERE accepted), max(event_time) FILTER (WHERE accepted) AS login_at,
       count(*) FILTER (WHERE NOT accepted) AS n_failed, count(DISTINCT address) FILTER (WHERE NOT accepted) AS n_addresses,
       count(DISTINCT source) FILTER (WHERE NOT accepted) AS n_sources,
       min(event_time) FILTER (WHERE NOT accepted) AS first_failed_at
FROM numbered GROUP BY username, earlier_logins HAVING bool_or(accepted)
"""

ERROR_CASCADES_SQL = _with(LINES_CTE, ERRORS_CTE, EVENT_TIMES_CTE) + """
, timed AS (
  SELECT e.source, e.file_path, e.line_no, t.event_time, regexp_replace(e.message, '[0-9]+', '#', 'g') AS template
  FROM errors e JOIN evt t USING (file_path, line_no) WHERE t.event_time IS NOT NULL
),
near AS (
  SELECT a.template, b.template AS other, a.file_path, a.line_no,
         bool_or(b.event_time < a.event_time) AS before, bool_or(b.event_time > a.event_time) AS after
  FROM timed a JOIN timed b ON a.source = b.source AND a.template <> b.template
   AND b.event_time BETWEEN a.event_time - INTERVAL 1 HOUR AND a.event_time + INTERVAL 1 HOUR
  GROUP BY ALL
)
SELECT template, other, n_errors, count(*) FILTER (WHERE before) AS n_before, count(*) FILTER (WHERE after) AS n_after
FROM near JOIN (SELECT template, count(*) AS n_errors FROM timed GROUP BY template) USING (template)
WHERE before OR after GROUP BY ALL
"""

MERGED_DAILY_LOGS_SQL = _with(LINES_CTE, EVENT_TIMES_CTE) + """
, timed AS (
  SELECT source, file_path, line_no, line, last_value(event_time IGNORE NULLS) OVER w AS line_time,
         CAST(last_value(naive_time IGNORE NULLS) OVER w AS DATE) AS day
  FROM evt WINDOW w AS (PARTITION BY file_path ORDER BY line_no)
)
SELECT source, day, row_number() OVER (PARTITION BY source, day ORDER BY line_time, file_path, line_no) AS position,
       line_time, file_path, line_no, line
FROM timed
"""

LOG_SEARCH_INDEX_SQL = _with(LINES_CTE) + """
SELECT source, file_path, word, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT source, file_path, line_no, unnest(string_split(line, ' ')) AS word FROM lines) WHERE word <> ''
GROUP BY source, file_path, word
"""

REFERENCE_SQL = {
    "logins_after_failures": LOGINS_AFTER_FAILURES_SQL,
    "error_cascades": ERROR_CASCADES_SQL,
    "merged_daily_logs": MERGED_DAILY_LOGS_SQL,
    "log_search_index": LOG_SEARCH_INDEX_SQL,
    "login_durations": LOGIN_DURATIONS_SQL,
    "errors_with_last_session": ERRORS_WITH_LAST_SESSION_SQL,
    "weekly_error_changes": WEEKLY_ERROR_CHANGES_SQL,
    "load_log_lines": LOAD_LOG_LINES_SQL,
    "extract_sessions": EXTRACT_SESSIONS_SQL,
    "extract_errors": EXTRACT_ERRORS_SQL,
    "rejected_lines": REJECTED_LINES_SQL,
    "session_start_lines": SESSION_START_LINES_SQL,
    "error_lines": ERROR_LINES_SQL,
    "lines_containing_all": LINES_CONTAINING_ALL_SQL,
    "line_counts": LINE_COUNTS_SQL,
    "error_counts": ERROR_COUNTS_SQL,
    "user_session_counts": USER_SESSION_COUNTS_SQL,
    "user_session_counts_exact": USER_SESSION_COUNTS_EXACT_SQL,
    "user_session_counts_many": USER_SESSION_COUNTS_MANY_SQL,
    "keyword_line_counts": KEYWORD_LINE_COUNTS_SQL,
    "error_share_by_source": ERROR_SHARE_BY_SOURCE_SQL,
    "parse_quality_report": PARSE_QUALITY_REPORT_SQL,
    "line_counts_by_site": LINE_COUNTS_BY_SITE_SQL,
    "empty_sources": EMPTY_SOURCES_SQL,
    "distinct_messages_per_source": DISTINCT_MESSAGES_PER_SOURCE_SQL,
    "unique_users": UNIQUE_USERS_SQL,
    "sessions_per_user": SESSIONS_PER_USER_SQL,
    "sessions_per_user_total": SESSIONS_PER_USER_TOTAL_SQL,
    "top_users_per_source": TOP_USERS_PER_SOURCE_SQL,
    "user_lists": USER_LISTS_SQL,
    "user_index": USER_INDEX_SQL,
    "user_presence": USER_PRESENCE_SQL,
    "users_on_both": USERS_ON_BOTH_SQL,
    "users_on_one": USERS_ON_ONE_SQL,
    "users_on_exactly": USERS_ON_EXACTLY_SQL,
    "users_by_source_count": USERS_BY_SOURCE_COUNT_SQL,
    "session_id_reuse": SESSION_ID_REUSE_SQL,
    "session_starts_by_hour_of_day": SESSION_STARTS_BY_HOUR_OF_DAY_SQL,
    "source_pair_overlap": SOURCE_PAIR_OVERLAP_SQL,
    "pseudonymized_sessions": PSEUDONYMIZED_SESSIONS_SQL,
    "top_errors": TOP_ERRORS_SQL,
    "error_message_counts": ERROR_MESSAGE_COUNTS_SQL,
    "top_errors_global": TOP_ERRORS_GLOBAL_SQL,
    "error_templates": ERROR_TEMPLATES_SQL,
    "error_counts_by_host": ERROR_COUNTS_BY_HOST_SQL,
    "word_counts": WORD_COUNTS_SQL,
    "tokenize_lines": TOKENIZE_LINES_SQL,
    "word_counts_top_k": WORD_COUNTS_TOP_K_SQL,
    "log_word_counts": LOG_WORD_COUNTS_SQL,
    "word_counts_sink": WORD_COUNTS_SINK_SQL,
    "tag_counts": TAG_COUNTS_SQL,
    "host_mismatch_lines": HOST_MISMATCH_LINES_SQL,
    "two_source_report": TWO_SOURCE_REPORT_SQL,
    "line_event_times": LINE_EVENT_TIMES_SQL,
    "hourly_line_counts": HOURLY_LINE_COUNTS_SQL,
    "daily_error_counts": DAILY_ERROR_COUNTS_SQL,
    "late_lines": LATE_LINES_SQL,
    "receipt_delay_stats": RECEIPT_DELAY_STATS_SQL,
    "file_line_summary": FILE_LINE_SUMMARY_SQL,
    "out_of_order_lines": OUT_OF_ORDER_LINES_SQL,
    "source_activity": SOURCE_ACTIVITY_SQL,
    "user_first_last_seen": USER_FIRST_LAST_SEEN_SQL,
    "late_lines_by_file": LATE_LINES_BY_FILE_SQL,
}
