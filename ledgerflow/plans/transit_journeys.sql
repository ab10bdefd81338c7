-- Taps of a card no more than two hours apart are one journey; a distinct line is one tap.
WITH split_lines AS (
  SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM (SELECT DISTINCT line FROM transit_tap_log)
), txns AS (
  SELECT line, f[1] AS card_id, f[2] AS txn_id, f[3] AS amount_raw, f[4] AS terminal_id,
         CASE WHEN regexp_full_match(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_cast(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS TIMESTAMP) END AS moment,
         CASE WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
              THEN CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)
              WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?NaN[\x00-\x20]*') THEN CAST('NaN' AS DOUBLE) END AS amount,
         length(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS trimmed_len
  FROM split_lines
), taps AS (
  SELECT *, moment - lag(moment) OVER (PARTITION BY card_id ORDER BY moment) > INTERVAL 2 HOURS AS begins
  FROM txns WHERE length(terminal_id) >= 3 AND moment IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN begins THEN 1 ELSE 0 END) OVER (PARTITION BY card_id ORDER BY moment) AS journey FROM taps
)
SELECT card_id, min(moment) AS started_at, max(moment) AS ended_at, arg_min(terminal_id, (moment, terminal_id)) AS origin,
       arg_max(terminal_id, (moment, terminal_id)) AS destination, count(*) AS n_taps,
       coalesce(sum(amount) FILTER (NOT isnan(amount)), 0) AS fare
FROM numbered GROUP BY card_id, journey
