-- Occurrences of every token (runs of characters other than space, tab, LF, CR, form feed).
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM text_corpus)
WHERE word <> ''
GROUP BY word
