-- uses: dated_snapshots, trade_reports
SELECT feed, ticker, day, count(*) AS total_rows, count(*) FILTER (is_test) AS test_rows
FROM (
    SELECT 'trades' AS feed, ticker, day, is_test FROM trade_reports WHERE file_name IS NOT NULL
    UNION ALL
    SELECT 'tickers', ticker, ts, is_test FROM dated_snapshots
)
GROUP BY ALL
