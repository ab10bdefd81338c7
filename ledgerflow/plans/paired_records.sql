-- Keys with exactly two bank/ledger rows: feed counts, both lines, payload agreement.
WITH tagged AS (
  SELECT substr(line, 1, 1) AS tag, split_part(substr(line, 2), ',', 1) AS key, line
  FROM feed_records
  WHERE substr(line, 1, 1) IN ('1', '2')
)
SELECT key,
       count(*) FILTER (WHERE tag = '1') AS n_bank,
       count(*) FILTER (WHERE tag = '2') AS n_ledger,
       list(line ORDER BY line) AS lines,
       substr(min(line), 2) = substr(max(line), 2) AS same_payload
FROM tagged
GROUP BY key
HAVING count(*) = 2
