-- uses: bar_trades, bars_1d
WITH counted AS (
    SELECT ticker, ts AS day, volume AS day_volume, count(*) OVER (PARTITION BY ticker) AS days
    FROM bars_1d
    WHERE volume > 0
)
SELECT
    ticker, (hour(wall_clock) * 2 + minute(wall_clock) // 30)::INT AS slot, days,
    sum(size)::BIGINT AS volume, sum(size / day_volume) / days AS mean_share
FROM bar_trades JOIN counted USING (ticker, day)
GROUP BY 1, 2, 3
