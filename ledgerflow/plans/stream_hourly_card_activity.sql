-- Payments per card and event hour, for rows whose field 4 is a valid 'YYYY-MM-DD HH:MM:SS' time.
WITH split_lines AS (
  SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM credit_txn_log
), timed AS (
  SELECT f[1] AS card_id,
         try_strptime(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') AS event_time,
         regexp_full_match(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AS well_formed,
         CASE WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
              THEN CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)
              WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?NaN[\x00-\x20]*') THEN CAST('NaN' AS DOUBLE) END AS amount
  FROM split_lines
)
SELECT card_id, date_trunc('hour', event_time) AS hour, count(*) AS n_txn,
       count(*) FILTER (WHERE amount >= 10 AND NOT isnan(amount)) AS n_qualifying
FROM timed
WHERE well_formed AND event_time IS NOT NULL
GROUP BY 1, 2
