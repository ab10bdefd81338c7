-- Per landed credit file: rows, lines, repeats, size, arrival time, distinct cards.
SELECT src_file,
       count(*) AS n_rows,
       count(DISTINCT byte_offset) AS n_lines,
       count(*) - count(DISTINCT byte_offset) AS n_repeats,
       max(byte_offset) + arg_max(strlen(line), byte_offset) + 1 AS n_bytes,
       max(landed_at) AS landed_at,
       count(DISTINCT split_part(line, ',', 1)) AS distinct_cards
FROM credit_txn_log
GROUP BY src_file
