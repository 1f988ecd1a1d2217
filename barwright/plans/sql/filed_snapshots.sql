-- The snapshots whose file name starts with a date, and whether each is of a test symbol.
SELECT
    *,
    EXISTS (
        SELECT 1 FROM symbol_rules
        WHERE regexp_matches(ticker, regex)
            AND coalesce(valid_from < ts, true) AND coalesce(ts < valid_to, true)
    ) AS is_test
FROM (
    SELECT
        try_cast(regexp_extract(file_name, '^\d{4}-\d\d-\d\d') AS DATE) AS ts,
        * REPLACE (coalesce(ticker, '') AS ticker)
    FROM raw_tickers
)
WHERE ts IS NOT NULL
