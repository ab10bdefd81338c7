-- Credit lines present in more than one row.
SELECT line, count(*) AS n_rows, count(DISTINCT (src_file, byte_offset)) AS n_places, count(DISTINCT src_file) AS n_files
FROM credit_txn_log
GROUP BY line
HAVING count(*) > 1
