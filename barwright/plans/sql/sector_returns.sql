-- uses: daily_returns, stored_snapshots
WITH known AS (
    SELECT ticker, ts, max(sic_code) // 100 AS sector, max(weighted_shares_outstanding) AS shares
    FROM stored_snapshots
    WHERE sic_code IS NOT NULL
        AND weighted_shares_outstanding > 0 AND isfinite(weighted_shares_outstanding)
    GROUP BY 1, 2
)
SELECT *, 100 * product(1 + weighted_ret) OVER (PARTITION BY sector ORDER BY day) AS index_level
FROM (
    SELECT
        sector, day, count(*) AS members, avg(ret) AS equal_ret,
        sum(previous_close * shares * ret) / sum(previous_close * shares) AS weighted_ret
    FROM daily_returns AS own ASOF JOIN known ON own.ticker = known.ticker AND previous_day >= ts
    GROUP BY 1, 2
)
