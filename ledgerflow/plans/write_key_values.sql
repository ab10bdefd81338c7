-- Every feed line written as a key with an empty value: the line and a tab.
SELECT line || chr(9) AS written FROM feed_records
