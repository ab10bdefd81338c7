-- Each distinct (file, offset) line, numbered within its file in offset order.
SELECT src_file, row_number() OVER (PARTITION BY src_file ORDER BY byte_offset) AS line_no, line
FROM (SELECT DISTINCT src_file, byte_offset, line FROM text_corpus)
