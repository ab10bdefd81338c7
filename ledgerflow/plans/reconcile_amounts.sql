-- Records and exact totals per key in both feeds; a place in a landed file is one record.
WITH records AS (
  SELECT DISTINCT src_file, byte_offset, line[1] AS tag, split_part(line[2:], ',', 1) AS key,
         CASE WHEN regexp_full_match(split_part(line, ',', 2), '-?[0-9]+(\.[0-9]{1,2})?')
              THEN CAST(split_part(line, ',', 2) AS DECIMAL(38,2)) END AS amount
  FROM feed_records WHERE line[1] IN ('1', '2')
), keys AS (
  SELECT key, count(*) FILTER (tag = '1') AS n_bank, count(*) FILTER (tag = '2') AS n_ledger,
         sum(amount) FILTER (tag = '1') AS bank_total, sum(amount) FILTER (tag = '2') AS ledger_total, count(amount) AS amounts
  FROM records GROUP BY key
)
SELECT key, n_bank, n_ledger, bank_total, ledger_total,
       CASE WHEN n_bank = 0 THEN 'ledger_only' WHEN n_ledger = 0 THEN 'bank_only' WHEN amounts < n_bank + n_ledger THEN 'no_amount'
            WHEN bank_total <> ledger_total THEN 'differs' ELSE 'agrees' END AS status
FROM keys
