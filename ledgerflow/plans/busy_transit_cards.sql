-- Per transit card: candidates, gate, and the taps the ranking keeps.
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
), per_card AS (
  SELECT card_id, count(*) AS n_candidates,
         count(*) FILTER (WHERE amount IS NULL OR (length(terminal_id) >= 3 AND (amount >= 10 OR isnan(amount)))) AS n_kept
  FROM txns
  WHERE trimmed_len > 5
  GROUP BY card_id
)
SELECT card_id, n_candidates, n_candidates > 1 AS passes, CASE WHEN n_candidates > 1 THEN n_kept ELSE 0 END AS n_ranked
FROM per_card
