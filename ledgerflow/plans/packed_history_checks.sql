-- Per stored line: records, stray '#', short records, foreign records and the sequencing gate.
WITH kv AS (
  SELECT src_file, byte_offset, split_part(line, chr(9), 1) AS card_id,
         substr(line, strpos(line, chr(9)) + 1) AS value
  FROM packed_history
), pieces AS (
  SELECT src_file, byte_offset, card_id, value, list_filter(string_split(value, '#'), lambda x: x <> '') AS recs FROM kv
), counted AS (
  SELECT src_file, byte_offset, card_id,
         len(recs) AS n_records,
         length(value) - length(replace(value, '#', '')) - len(recs) AS n_extra_hash,
         len(list_filter(recs, lambda x: length(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <= 10)) AS n_short,
         len(list_filter(recs, lambda x: split_part(x, ',', 1) <> card_id)) AS n_foreign
  FROM pieces
)
SELECT src_file, byte_offset, card_id, n_records, n_extra_hash, n_short, n_foreign, n_records - n_short > 3 AS passes
FROM counted
