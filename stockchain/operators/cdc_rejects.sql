-- Change-capture messages that cannot be routed, with the reason, for DuckDB
-- over the message table registered as the view cdc_envelopes.
-- bad_json: the value is not a JSON object.
-- no_table: an insert of a non-empty row whose table member is not a string.
WITH m AS (
  SELECT kafka_partition, kafka_offset, value,
         CASE WHEN json_valid(value) THEN json_type(value) END AS kind,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN json_type(value, '$.type') END AS type_kind,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN json_extract_string(value, '$.type') END AS op_type,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN json_type(value, '$.table') END AS table_kind,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN json_type(value, '$.data') END AS data_kind,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.data') = 'OBJECT'
              THEN len(json_keys(value, '$.data')) END AS data_keys
  FROM cdc_envelopes)
SELECT kafka_partition, kafka_offset,
       CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'bad_json' ELSE 'no_table' END AS reason, value
FROM m
WHERE kind IS DISTINCT FROM 'OBJECT'
   OR (type_kind = 'VARCHAR' AND op_type = 'insert' AND data_kind = 'OBJECT' AND data_keys > 0
       AND table_kind IS DISTINCT FROM 'VARCHAR')
