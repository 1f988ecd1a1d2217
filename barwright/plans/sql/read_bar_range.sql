-- uses: bar_trades, bars_1m
SELECT *
FROM bars_1m
WHERE ticker IN (SELECT ticker FROM bar_trades GROUP BY 1 ORDER BY count(*) DESC, ticker LIMIT 3)
    AND timezone('America/New_York', timezone('UTC', ts)) >= '2024-12-30 09:30:00'
    AND timezone('America/New_York', timezone('UTC', ts)) < '2025-01-03 19:30:00'
