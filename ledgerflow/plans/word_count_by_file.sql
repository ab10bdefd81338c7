-- Token occurrences per landed file.
SELECT src_file, word, count(*) AS n
FROM (SELECT src_file, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM text_corpus)
WHERE word <> ''
GROUP BY src_file, word
