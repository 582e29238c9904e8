-- Each CSV record with its unquoted fields, which are null if its quoting is broken.
SELECT
    *,
    CASE WHEN regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM extract_records
