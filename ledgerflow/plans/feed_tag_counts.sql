-- Rows and distinct keys per leading character.
SELECT substr(line, 1, 1) AS tag, count(*) AS n, count(DISTINCT split_part(substr(line, 2), ',', 1)) AS n_keys
FROM feed_records
GROUP BY 1
