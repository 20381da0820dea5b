"""DuckDB statement fragments describing kept behaviour events.

Shared by the expected-result statements of the topic jobs: each distinct record
once, null and empty payloads skipped, and only complete UTF-8 JSON objects
decoded.  Hours and days are taken in UTC.
"""

# Distinct records with a decodable JSON-object payload, as DuckDB views.
EVENTS_CTE = """
WITH records AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", "timestamp", value
  FROM behavior_topic
), texts AS (
  SELECT topic, partition, "offset", "timestamp", try(decode(value)) AS s
  FROM records
  WHERE value IS NOT NULL AND octet_length(value) > 0
), events AS (
  SELECT topic, partition, "offset", "timestamp",
         timezone('UTC', "timestamp") AS ts,
         json_extract_string(s, '$.user_id') AS user_id,
         json_extract_string(s, '$.item_id') AS item_id,
         json_extract_string(s, '$.category_id') AS category_id,
         json_extract_string(s, '$.behavior') AS behavior
  FROM texts
  WHERE json_valid(s) AND CASE WHEN json_valid(s) THEN json_type(s) END = 'OBJECT'
), nevents AS (
  SELECT *, CASE WHEN trim(behavior, ' ') IS NULL OR trim(behavior, ' ') = '' THEN 'unknown'
                 ELSE lower(trim(behavior, ' ')) END AS nbehavior
  FROM events
)
"""
