-- uses: bar_trades
SELECT
    ticker, day,
    CASE
        WHEN wall_clock::TIME < '09:30' THEN 'pre'
        WHEN wall_clock::TIME < '16:00' THEN 'regular'
        ELSE 'post'
    END AS session,
    {bar_measures}
FROM bar_trades
GROUP BY 1, 2, 3
