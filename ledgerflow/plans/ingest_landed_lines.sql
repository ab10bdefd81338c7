-- One row per landed (src_file, byte_offset) of the credit log.
SELECT DISTINCT src_file, byte_offset, line, landed_at FROM credit_txn_log
