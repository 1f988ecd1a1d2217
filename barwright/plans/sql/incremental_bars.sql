-- uses: bucketed_trades
SELECT
    level, ts, ticker, {bar_measures},
    count(*) FILTER (file_name = (SELECT max(file_name) FROM raw_trades)) AS new_count
FROM bucketed_trades
WHERE file_name IS NOT NULL
GROUP BY 1, 2, 3
HAVING new_count > 0
