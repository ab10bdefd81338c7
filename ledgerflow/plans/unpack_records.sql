-- One row per non-empty record of each stored history line.
WITH kv AS (
  SELECT src_file, byte_offset, split_part(line, chr(9), 1) AS card_id,
         list_filter(string_split(substr(line, strpos(line, chr(9)) + 1), '#'), lambda x: x <> '') AS records
  FROM packed_history
)
SELECT src_file, byte_offset, CAST(generate_subscripts(records, 1) AS INTEGER) AS piece_no, card_id, unnest(records) AS record
FROM kv
