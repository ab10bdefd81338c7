-- Every transit line with its first validation failure or 'ok'.
WITH split_lines AS (
  SELECT line, src_file, byte_offset, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM transit_tap_log
), txns AS (
  SELECT line, src_file, byte_offset, f[1] AS card_id, f[2] AS txn_id, f[3] AS amount_raw, f[4] AS terminal_id,
         len(f) AS n_fields,
         CASE WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
              THEN CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)
              WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?NaN[\x00-\x20]*') THEN CAST('NaN' AS DOUBLE) END AS amount,
         length(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS trimmed_len
  FROM split_lines
)
SELECT CASE WHEN trimmed_len = 0 THEN 'blank'
            WHEN trimmed_len <= 5 THEN 'short'
            WHEN line = 'card,txn,amount,terminal' THEN 'header'
            WHEN n_fields < 4 THEN 'missing_field'
            WHEN amount IS NULL THEN 'bad_amount'
            WHEN length(terminal_id) < 3 THEN 'bad_terminal'
            ELSE 'ok' END AS status,
       card_id, txn_id, amount, terminal_id, line, src_file, byte_offset
FROM txns
