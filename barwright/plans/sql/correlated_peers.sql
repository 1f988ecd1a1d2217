-- uses: daily_returns, stored_snapshots
WITH classified AS (
    SELECT *
    FROM daily_returns
    JOIN (
        SELECT ticker, last(sic_code ORDER BY ts, sic_code) AS sic_code
        FROM stored_snapshots
        WHERE sic_code IS NOT NULL
        GROUP BY 1
    ) USING (ticker)
), pairs AS (
    SELECT
        own.ticker, other.ticker AS peer, sic_code, count(*) AS days,
        corr(own.ret, other.ret) AS correlation
    FROM classified AS own JOIN classified AS other USING (sic_code, day)
    WHERE own.ticker <> other.ticker
    GROUP BY 1, 2, 3
    HAVING days >= 20 AND min(own.ret) < max(own.ret) AND min(other.ret) < max(other.ret)
)
SELECT
    ticker,
    row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer)::INT AS place,
    peer, sic_code, days, correlation
FROM pairs
QUALIFY place <= 3
