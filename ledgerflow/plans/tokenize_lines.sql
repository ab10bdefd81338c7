-- One row per token occurrence with its 1-based position among the line's tokens.
WITH pieces AS (
  SELECT src_file, byte_offset, list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda x: x <> '') AS words
  FROM text_corpus
)
SELECT src_file, byte_offset, CAST(generate_subscripts(words, 1) AS INTEGER) AS pos, unnest(words) AS word
FROM pieces
