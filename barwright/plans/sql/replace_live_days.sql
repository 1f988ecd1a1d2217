-- uses: accepted_trades
SELECT day AS ts, ticker, {bar_measures}, count(*) FILTER (file_name IS NULL) AS live_count
FROM accepted_trades
WHERE eligible
    AND (file_name IS NOT NULL OR day::VARCHAR NOT IN (SELECT left(file_name, 10) FROM raw_trades))
GROUP BY 1, 2
