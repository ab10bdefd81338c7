-- Final state of the streaming unpaired set: equal to the batch unpaired records.
WITH tagged AS (
  SELECT substr(line, 1, 1) AS tag, split_part(substr(line, 2), ',', 1) AS key, line
  FROM feed_records
  WHERE substr(line, 1, 1) IN ('1', '2')
)
SELECT tag, key, line
FROM tagged
WHERE key IN (SELECT key FROM tagged GROUP BY key HAVING count(*) <> 2)
