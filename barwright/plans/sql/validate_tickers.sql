SELECT
    file_name, ticker, sic_code, total_employees,
    CASE
        WHEN try_cast(regexp_extract(file_name, '^\d{4}-\d\d-\d\d') AS DATE) IS NULL THEN 'date'
        WHEN sic_code NOT BETWEEN 0 AND 65535 THEN 'sic_code'
        WHEN total_employees NOT BETWEEN 0 AND 4294967295 THEN 'total_employees'
    END AS reason
FROM raw_tickers
WHERE reason IS NOT NULL
