"""DuckDB statements that state what the chat-export queries return.

They are written independently of the Spark plans, over the landed tables
registered as views under their names (``chat_records``), and serve as
oracles in the tests. ``ENRICHED_EXPORT`` is the shared first step: the
export with the five derived columns for the run instant 2024-12-01 12:00 UTC.
"""

ENRICHED_EXPORT = """
WITH shaped AS (
  SELECT *,
         CASE WHEN regexp_full_match(startDate,
                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]')
              THEN string_split_regex(startDate, '[- :]') END AS p
  FROM chat_records
), hours AS (
  SELECT *,
         CAST(p[4] AS INTEGER) AS h,
         upper(p[7]) = 'PM' AS pm,
         length(p[4]) = 2 AS two_digit
  FROM shaped
), chosen AS (
  SELECT *,
         CASE WHEN two_digit AND NOT pm AND h <= 11 THEN h
              WHEN two_digit AND pm AND h BETWEEN 12 AND 23 THEN h END AS strict_h,
         CASE WHEN two_digit AND NOT pm AND h <= 11 THEN h
              WHEN two_digit AND pm AND h BETWEEN 12 AND 23 THEN h
              WHEN h BETWEEN 1 AND 12 AND pm THEN (h % 12) + 12
              WHEN h BETWEEN 1 AND 12 THEN h % 12 END AS default_h
  FROM hours
), stamped AS (
  SELECT *,
         try_strptime(p[1] || '-' || p[2] || '-' || p[3] || ' ' || lpad(CAST(strict_h AS VARCHAR), 2, '0')
                      || ':' || p[5] || ':' || p[6], '%Y-%m-%d %H:%M:%S') AS strict_start,
         try_strptime(p[1] || '-' || p[2] || '-' || p[3] || ' ' || lpad(CAST(default_h AS VARCHAR), 2, '0')
                      || ':' || p[5] || ':' || p[6], '%Y-%m-%d %H:%M:%S') AS start
  FROM chosen
), enriched AS (
  SELECT id, appId, accountId, referrer, startDate, userAgent, ip, page, visitorId, visitorName,
         visitorPhone, visitorEmail, agentName, agentId, duration, visits, messages,
         TIMESTAMP '2024-12-01 12:00:00' AS ingestion_timestamp,
         DATE '2024-12-01' AS processing_date,
         CAST(len(messages) AS INTEGER) AS message_count,
         start AS chat_start_timestamp,
         CAST(start AS DATE) AS chat_date,
         strict_start
  FROM stamped
)
"""

PARSE_START_TIMESTAMP = ENRICHED_EXPORT + """
SELECT id, startDate, strict_start, chat_start_timestamp AS start FROM enriched
"""

DERIVE_CHAT_DATE = ENRICHED_EXPORT + """
SELECT id, chat_start_timestamp, chat_date FROM enriched
"""

MESSAGE_COUNT = """
SELECT id, CAST(len(messages) AS INTEGER) AS message_count FROM chat_records
"""

DAILY_ACTIVITY_REPORT = ENRICHED_EXPORT + """
SELECT chat_date,
       CAST(count(*) AS BIGINT) AS chat_count,
       CAST(sum(message_count) AS BIGINT) AS total_messages,
       CAST(count(DISTINCT visitorId) AS BIGINT) AS unique_visitors
FROM enriched
WHERE chat_date >= DATE '2024-11-24'
GROUP BY chat_date
ORDER BY chat_date DESC
"""

REPORT_NEWEST_FIRST = ENRICHED_EXPORT + """
SELECT chat_date,
       CAST(count(*) AS BIGINT) AS chat_count,
       CAST(sum(message_count) AS BIGINT) AS total_messages,
       CAST(count(DISTINCT visitorId) AS BIGINT) AS unique_visitors
FROM enriched
WHERE chat_date IS NOT NULL
GROUP BY chat_date
ORDER BY chat_date DESC
"""

DAILY_CHAT_COUNT = ENRICHED_EXPORT + """
SELECT chat_date, CAST(count(*) AS BIGINT) AS chat_count FROM enriched GROUP BY chat_date
"""

DAILY_MESSAGE_TOTAL = ENRICHED_EXPORT + """
SELECT chat_date, CAST(sum(message_count) AS BIGINT) AS total_messages FROM enriched GROUP BY chat_date
"""

DAILY_UNIQUE_VISITORS = ENRICHED_EXPORT + """
SELECT chat_date, CAST(count(DISTINCT visitorId) AS BIGINT) AS unique_visitors FROM enriched GROUP BY chat_date
"""

DAILY_REPORT_BY_APP = ENRICHED_EXPORT + """
SELECT appId, chat_date,
       CAST(count(*) AS BIGINT) AS chat_count,
       CAST(sum(message_count) AS BIGINT) AS total_messages,
       CAST(count(DISTINCT visitorId) AS BIGINT) AS unique_visitors
FROM enriched
WHERE chat_date IS NOT NULL
GROUP BY appId, chat_date
"""

AGENT_DAILY_ACTIVITY = ENRICHED_EXPORT + """
SELECT agentId, chat_date,
       CAST(count(*) AS BIGINT) AS chat_count,
       CAST(sum(message_count) AS BIGINT) AS total_messages,
       CAST(sum(coalesce(len(list_filter(messages, lambda m: m.type = 'agent')), 0)) AS BIGINT) AS agent_messages
FROM enriched
WHERE chat_date IS NOT NULL
GROUP BY agentId, chat_date
"""

AVAILABILITY_CLASS = ENRICHED_EXPORT + """
SELECT id, chat_start_timestamp,
       CASE WHEN chat_start_timestamp IS NULL THEN NULL
            WHEN dayofweek(chat_start_timestamp) IN (0, 6) THEN 'weekend'
            WHEN hour(chat_start_timestamp) >= 9 AND hour(chat_start_timestamp) < 17 THEN 'online'
            ELSE 'after_hours' END AS availability
FROM enriched
"""

CONTACT_ROUTE = """
WITH labelled AS (""" + AVAILABILITY_CLASS + """)
SELECT id, availability,
       CASE availability WHEN 'online' THEN 'live_chat' WHEN 'after_hours' THEN 'leave_message'
                         WHEN 'weekend' THEN 'leave_message' END AS action,
       CASE availability WHEN 'online' THEN 'chat_request' WHEN 'after_hours' THEN 'offline_message'
                         WHEN 'weekend' THEN 'offline_message' END AS subject_code,
       CASE availability WHEN 'online' THEN 'connecting' WHEN 'after_hours' THEN 'offline_weekday'
                         WHEN 'weekend' THEN 'offline_weekend' END AS notice_code,
       CAST(CASE availability WHEN 'after_hours' THEN 24 WHEN 'weekend' THEN 24 END AS INTEGER)
         AS reply_within_hours
FROM labelled
"""

CHATS_BY_AVAILABILITY = """
WITH labelled AS (""" + ENRICHED_EXPORT + """
  SELECT *,
         CASE WHEN dayofweek(chat_start_timestamp) IN (0, 6) THEN 'weekend'
              WHEN hour(chat_start_timestamp) >= 9 AND hour(chat_start_timestamp) < 17 THEN 'online'
              ELSE 'after_hours' END AS availability
  FROM enriched WHERE chat_date IS NOT NULL
)
SELECT chat_date, availability,
       CAST(count(*) AS BIGINT) AS chat_count,
       CAST(sum(message_count) AS BIGINT) AS total_messages,
       CAST(count(*) FILTER (WHERE agentId IS NULL) AS BIGINT) AS unanswered
FROM labelled
GROUP BY chat_date, availability
"""

TOP_VISITORS = ENRICHED_EXPORT + """
, per_visitor AS (
  SELECT visitorId, CAST(count(*) AS BIGINT) AS chats, min(chat_date) AS first_day, max(chat_date) AS last_day
  FROM enriched WHERE visitorId IS NOT NULL GROUP BY visitorId
)
SELECT CAST(row_number() OVER (ORDER BY chats DESC, visitorId ASC) AS INTEGER) AS rank,
       visitorId, chats, first_day, last_day
FROM per_visitor
ORDER BY chats DESC, visitorId ASC
LIMIT 10
"""

ROW_COUNTS = ENRICHED_EXPORT + """
SELECT CAST(count(*) AS BIGINT) AS chat_rows,
       CAST(sum(message_count) AS BIGINT) AS message_rows,
       CAST(count(chat_date) AS BIGINT) AS dated_rows,
       CAST(count(*) - count(chat_date) AS BIGINT) AS undated_rows
FROM enriched
"""

CHAT_BATCH_SUMMARY = ENRICHED_EXPORT + """
SELECT chat_date, visitorName, agentName, duration, message_count FROM enriched
"""

FILTER_VISITOR_IDS = ENRICHED_EXPORT + """
SELECT id, chat_date FROM enriched WHERE visitorId = 'v_7c1e0a9d52b34f68e1a0c3d2'
"""

TIMED_MESSAGES = """
WITH positioned AS (
  SELECT id AS chat_id, unnest(messages) AS m, generate_subscripts(messages, 1) AS position
  FROM chat_records
), timed AS (
  SELECT chat_id, CAST(position AS INTEGER) AS position, m.timestamp AS message_timestamp_ms,
         timezone('America/New_York', timezone('UTC', make_timestamp(m.timestamp * 1000))) AS local_time
  FROM positioned
  WHERE m.timestamp IS NOT NULL
)
"""

LOCAL_CLOCK_PARTS = TIMED_MESSAGES + """
SELECT chat_id, position, message_timestamp_ms, local_time,
       CAST(dayofweek(local_time) AS INTEGER) AS day,
       CAST(hour(local_time) AS INTEGER) AS hour,
       CAST(minute(local_time) AS INTEGER) AS minute
FROM timed
"""

MESSAGE_AVAILABILITY = TIMED_MESSAGES + """
SELECT chat_id, position, local_time,
       CASE WHEN local_time IS NULL THEN NULL
            WHEN dayofweek(local_time) IN (0, 6) THEN 'weekend'
            WHEN hour(local_time) >= 9 AND hour(local_time) < 17 THEN 'online'
            ELSE 'after_hours' END AS availability
FROM timed
"""
