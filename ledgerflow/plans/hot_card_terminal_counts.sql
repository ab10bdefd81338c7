-- Rows per terminal of each card that holds at least a hundredth of all lines.
WITH split_lines AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM credit_txn_log
), hot AS (
  SELECT f[1] AS card_id FROM split_lines GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM split_lines)
)
SELECT f[1] AS card_id, f[4] AS terminal_id, count(*) AS n_rows
FROM split_lines WHERE f[1] IN (SELECT card_id FROM hot) GROUP BY 1, 2
