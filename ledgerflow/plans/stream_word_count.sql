-- Final state of the streaming word count: equal to the batch word count.
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM text_corpus)
WHERE word <> ''
GROUP BY word
