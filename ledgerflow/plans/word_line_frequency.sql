-- Per token: rows containing it at least once, and distinct files among them.
WITH per_row AS (
  SELECT src_file, byte_offset, line,
         list_distinct(list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda x: x <> '')) AS words,
         row_number() OVER () AS row_id
  FROM text_corpus
)
SELECT word, count(*) AS n_lines, count(DISTINCT src_file) AS n_files
FROM (SELECT src_file, row_id, unnest(words) AS word FROM per_row)
GROUP BY word
