-- uses: bars_1d, stored_snapshots
WITH counts AS (
    SELECT ticker, ts AS snapshot_date, max(weighted_shares_outstanding) AS shares
    FROM stored_snapshots
    WHERE weighted_shares_outstanding > 0 AND isfinite(weighted_shares_outstanding)
    GROUP BY 1, 2
)
SELECT
    bar.ticker, ts AS day, close, snapshot_date, shares, close * shares AS market_cap,
    volume / shares AS turnover
FROM bars_1d AS bar ASOF LEFT JOIN counts ON bar.ticker = counts.ticker AND ts >= snapshot_date
WHERE close > 0
