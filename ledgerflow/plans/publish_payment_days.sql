-- Every distinct payment line with a usable amount, typed, with its day and first arrival.
WITH split_lines AS (
  SELECT line, first_landed_at, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM (SELECT line, min(landed_at) AS first_landed_at FROM credit_txn_log GROUP BY line)
), txns AS (
  SELECT line, first_landed_at, f[1] AS card_id, f[2] AS txn_id, f[3] AS amount_raw, f[4] AS terminal_id,
         CASE WHEN regexp_full_match(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_cast(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS TIMESTAMP) END AS moment,
         CASE WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
              THEN CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)
              WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?NaN[\x00-\x20]*') THEN CAST('NaN' AS DOUBLE) END AS amount,
         length(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS trimmed_len
  FROM split_lines
)
SELECT line, card_id, txn_id, amount, terminal_id, moment AS paid_at, CAST(moment AS DATE) AS day, first_landed_at
FROM txns WHERE amount IS NOT NULL
