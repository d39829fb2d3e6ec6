"""DuckDB statements that state what the reply queries return.

Written independently of the Spark plans over the ``chat_responses`` view;
the tests compare both.
"""

PARSED_REPLIES = """
WITH valid AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j
  FROM chat_responses
), parsed AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object
  FROM valid
), flagged AS (
  SELECT *,
         coalesce(http_status = 200 AND is_object
                  AND json_type(j, '$.apiStatus') = 'VARCHAR'
                  AND json_extract_string(j, '$.apiStatus') = 'Success', false) AS successful
  FROM parsed
)
"""

FETCH_ERRORS = PARSED_REPLIES + """
SELECT response_id, app_id, date_from AS request_day,
       CASE WHEN http_status IS NULL THEN 'transport'
            WHEN http_status <> 200 THEN 'http'
            WHEN NOT is_object THEN 'json'
            ELSE 'api' END AS error_kind,
       CASE WHEN http_status IS NULL THEN transport_error
            WHEN http_status <> 200 THEN 'HTTP status ' || CAST(http_status AS VARCHAR)
            WHEN body IS NULL THEN 'empty body'
            WHEN NOT is_object THEN 'body is not a JSON object'
            ELSE coalesce(json_extract_string(j, '$.apiStatusMessage'), 'Unknown error') END AS message
FROM flagged
WHERE NOT successful
"""

NEWEST_SUCCESSFUL_REPLY = PARSED_REPLIES + """
, ranked AS (
  SELECT app_id, date_from AS request_day, response_id, fetched_at,
         CAST(CASE WHEN json_type(j, '$.chats') = 'ARRAY' THEN json_array_length(j, '$.chats') ELSE 0 END
              AS BIGINT) AS chat_count,
         row_number() OVER (PARTITION BY app_id, date_from ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM flagged WHERE successful
), attempts AS (
  SELECT app_id, date_from AS request_day, CAST(count(*) AS BIGINT) AS attempts
  FROM chat_responses GROUP BY app_id, date_from
)
SELECT r.app_id, r.request_day, r.response_id, r.fetched_at, a.attempts, r.chat_count
FROM ranked r JOIN attempts a USING (app_id, request_day)
WHERE rn = 1
"""

UNKNOWN_RECORD_KEYS = PARSED_REPLIES + """
, elements AS (
  SELECT unnest(CAST(json_extract(j, '$.chats') AS JSON[])) AS e
  FROM flagged
  WHERE successful AND json_type(j, '$.chats') = 'ARRAY'
), keys AS (
  SELECT unnest(json_keys(e)) AS key_name FROM elements WHERE json_type(e) = 'OBJECT'
)
SELECT key_name, CAST(count(*) AS BIGINT) AS records
FROM keys
WHERE key_name NOT IN ('id', 'appId', 'accountId', 'referrer', 'startDate', 'userAgent', 'ip', 'page',
                       'visitorId', 'visitorName', 'visitorPhone', 'visitorEmail', 'agentName', 'agentId',
                       'duration', 'visits', 'messages')
GROUP BY key_name
"""
