-- Qualifying payments of cards with more than three, numbered per card by terminal, amount descending.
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
), qualifying AS (
  SELECT * FROM txns WHERE amount >= 10 AND NOT isnan(amount) AND trimmed_len > 10
), gated AS (
  SELECT * FROM qualifying WHERE card_id IN (SELECT card_id FROM qualifying GROUP BY card_id HAVING count(*) > 3)
)
SELECT txn_id, card_id,
       CAST(row_number() OVER (PARTITION BY card_id ORDER BY terminal_id ASC NULLS FIRST, amount DESC, txn_id, line) AS INTEGER) AS seq,
       terminal_id, amount
FROM gated
