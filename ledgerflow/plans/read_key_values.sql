-- Stored key-value lines split at the first tab.
SELECT CASE WHEN strpos(line, chr(9)) > 0 THEN split_part(line, chr(9), 1) ELSE line END AS key,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS value,
       src_file, byte_offset
FROM packed_history
