-- Final state of the streaming transit ranking: equal to the batch ranking.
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
), candidates AS (
  SELECT * FROM txns WHERE trimmed_len > 5
), gated AS (
  SELECT * FROM candidates
  WHERE card_id IN (SELECT card_id FROM candidates GROUP BY card_id HAVING count(*) > 1)
    AND (amount IS NULL OR (length(terminal_id) >= 3 AND (amount >= 10 OR isnan(amount))))
)
SELECT txn_id, terminal_id, card_id,
       CAST(row_number() OVER (PARTITION BY card_id, terminal_id
            ORDER BY CASE WHEN isnan(amount) THEN NULL ELSE amount END DESC NULLS LAST, txn_id, line) AS INTEGER) AS seq,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
FROM gated
