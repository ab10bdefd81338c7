-- Payments of cards with stored history at terminals that this history does not hold.
WITH split_lines AS (
  SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM (SELECT DISTINCT line FROM credit_txn_log)
), txns AS (
  SELECT line, f[1] AS card_id, f[2] AS txn_id, f[3] AS amount_raw, f[4] AS terminal_id,
         CASE WHEN regexp_full_match(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_cast(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS TIMESTAMP) END AS moment,
         CASE WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
              THEN CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)
              WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?NaN[\x00-\x20]*') THEN CAST('NaN' AS DOUBLE) END AS amount,
         length(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS trimmed_len
  FROM split_lines
), records AS (
  SELECT split_part(line, chr(9), 1) AS card_id, unnest(string_split(split_part(line, chr(9), 2), '#')) AS record
  FROM packed_history
), known AS (
  SELECT DISTINCT card_id, string_split(regexp_replace(record, ',+$', ''), ',')[4] AS terminal_id FROM records WHERE record <> ''
)
SELECT line, card_id, txn_id, terminal_id, amount FROM txns
WHERE amount >= 10 AND NOT isnan(amount) AND length(terminal_id) >= 3 AND card_id IN (SELECT card_id FROM known)
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.card_id = txns.card_id AND k.terminal_id = txns.terminal_id)
