-- Stored records merged with this month's qualifying payments, per card.
WITH split_lines AS (
  SELECT line, src_file, byte_offset, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM credit_txn_log
), txns AS (
  SELECT line, src_file, byte_offset, f[1] AS card_id, f[2] AS txn_id, f[3] AS amount_raw, f[4] AS terminal_id,
         len(f) AS n_fields,
         CASE WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
              THEN CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)
              WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?NaN[\x00-\x20]*') THEN CAST('NaN' AS DOUBLE) END AS amount,
         length(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS trimmed_len
  FROM split_lines
), old AS (
  SELECT split_part(line, chr(9), 1) AS card_id,
         unnest(list_filter(string_split(substr(line, strpos(line, chr(9)) + 1), '#'), lambda x: x <> '')) AS record,
         1 AS is_old
  FROM packed_history
), new AS (
  SELECT card_id, line AS record, 0 AS is_old FROM txns WHERE amount >= 10 AND NOT isnan(amount)
)
SELECT card_id, list(record ORDER BY record) AS records, sum(is_old) AS n_old, sum(1 - is_old) AS n_new
FROM (SELECT * FROM old UNION ALL SELECT * FROM new)
GROUP BY card_id
