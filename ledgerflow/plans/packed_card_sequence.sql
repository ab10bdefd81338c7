-- Records of each stored line (trimmed longer than 10 characters), numbered when more than three remain.
WITH kv AS (
  SELECT src_file, byte_offset,
         list_filter(string_split(substr(line, strpos(line, chr(9)) + 1), '#'),
                     lambda x: length(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) > 10) AS records
  FROM packed_history
), recs AS (
  SELECT src_file, byte_offset, unnest(records) AS record FROM kv WHERE len(records) > 3
), fields AS (
  SELECT src_file, byte_offset, record, string_split(regexp_replace(record, ',+$', ''), ',') AS f FROM recs
), typed AS (
  SELECT src_file, byte_offset, record, f[1] AS card_id, f[2] AS txn_id, f[4] AS terminal_id,
         CASE WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
              THEN CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)
              WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?NaN[\x00-\x20]*') THEN CAST('NaN' AS DOUBLE) END AS amount
  FROM fields
)
SELECT src_file, byte_offset, txn_id, card_id,
       CAST(row_number() OVER (PARTITION BY src_file, byte_offset
            ORDER BY terminal_id ASC NULLS FIRST, amount DESC NULLS LAST, txn_id, record) AS INTEGER) AS seq,
       terminal_id, amount
FROM typed
