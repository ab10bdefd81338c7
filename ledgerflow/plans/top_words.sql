-- The 100 most frequent tokens, ties by word.
WITH counts AS (
  SELECT word, count(*) AS n
  FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM text_corpus)
  WHERE word <> ''
  GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank, word, n
FROM counts
QUALIFY rank <= 100
