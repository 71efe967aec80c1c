"""DuckDB SQL shared by the statements that check the jobs in tests.

The views carry the table names (``broker_records``, ``keyed_tuples`` ...).
``DECODED_RECORDS_SQL`` states the event validity rule independently of the
Spark codec: one row per distinct record with its reason and event fields.
"""

DECODED_RECORDS_SQL = """
WITH distinct_records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
         epoch_ms("timestamp") AS record_ms, value, try(decode(value)) AS txt
  FROM broker_records
),
typed AS (
  SELECT *,
    CASE WHEN txt IS NOT NULL AND regexp_matches(txt, '^[ \\t\\r\\n]*\\{') AND json_valid(txt)
         THEN txt END AS obj
  FROM distinct_records
),
checked AS (
  SELECT *,
    json_type(obj, '$."userId"') AS t_user, json_type(obj, '$."itemId"') AS t_item,
    json_type(obj, '$."ts"') AS t_ts, json_type(obj, '$."category"') AS t_cat,
    json_type(obj, '$."clientIp"') AS t_ip, json_type(obj, '$."action"') AS t_action
  FROM typed
),
reasons AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN 'null'
      WHEN obj IS NULL THEN 'malformed'
      WHEN NOT (
        (t_user IS NULL OR t_user = 'NULL' OR (t_user IN ('BIGINT', 'UBIGINT')
             AND try_cast(json_extract_string(obj, '$."userId"') AS INTEGER) IS NOT NULL))
        AND (t_item IS NULL OR t_item = 'NULL' OR (t_item IN ('BIGINT', 'UBIGINT')
             AND try_cast(json_extract_string(obj, '$."itemId"') AS INTEGER) IS NOT NULL))
        AND (t_ts IS NULL OR t_ts = 'NULL' OR (t_ts IN ('BIGINT', 'UBIGINT')
             AND try_cast(json_extract_string(obj, '$."ts"') AS BIGINT) IS NOT NULL))
        AND (t_cat IS NULL OR t_cat IN ('NULL', 'VARCHAR'))
        AND (t_ip IS NULL OR t_ip IN ('NULL', 'VARCHAR'))
        AND (t_action IS NULL OR t_action IN ('NULL', 'VARCHAR'))
      ) THEN 'type'
    END AS reason
  FROM checked
)
SELECT topic, "partition", "offset", record_ms, value, reason,
  CASE WHEN reason IS NULL THEN CAST(json_extract_string(obj, '$."userId"') AS INTEGER) END AS user_id,
  CASE WHEN reason IS NULL THEN CAST(json_extract_string(obj, '$."itemId"') AS INTEGER) END AS item_id,
  CASE WHEN reason IS NULL THEN json_extract_string(obj, '$."category"') END AS category,
  CASE WHEN reason IS NULL THEN json_extract_string(obj, '$."clientIp"') END AS client_ip,
  CASE WHEN reason IS NULL THEN json_extract_string(obj, '$."action"') END AS action,
  CASE WHEN reason IS NULL THEN CAST(json_extract_string(obj, '$."ts"') AS BIGINT) END AS ts
FROM reasons
"""

VALID_EVENTS_SQL = f"""
SELECT topic, "partition", "offset", record_ms, user_id, item_id, category, client_ip, action, ts
FROM ({DECODED_RECORDS_SQL}) WHERE reason IS NULL
"""
