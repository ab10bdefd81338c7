-- Per key that fails to pair: rows in each feed and in total.
WITH tagged AS (
  SELECT substr(line, 1, 1) AS tag, split_part(substr(line, 2), ',', 1) AS key
  FROM feed_records
  WHERE substr(line, 1, 1) IN ('1', '2')
)
SELECT key,
       count(*) FILTER (WHERE tag = '1') AS n_bank,
       count(*) FILTER (WHERE tag = '2') AS n_ledger,
       count(*) AS n_total
FROM tagged
GROUP BY key
HAVING count(*) <> 2
