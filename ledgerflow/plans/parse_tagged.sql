-- Tag, key and payload of every non-empty feed line.
SELECT substr(line, 1, 1) AS tag,
       split_part(substr(line, 2), ',', 1) AS key,
       CASE WHEN strpos(substr(line, 2), ',') > 0 THEN substr(substr(line, 2), strpos(substr(line, 2), ',') + 1) END AS payload,
       line, src_file, byte_offset
FROM feed_records
WHERE line <> ''
