-- uses: bars_1mo
WITH months AS (
    SELECT
        ts, ticker, close, (close - open) / open AS signal,
        row_number() OVER (PARTITION BY ts ORDER BY signal, ticker) - 1 AS number,
        (1 + 5 * number // count(*) OVER (PARTITION BY ts))::INT AS quintile
    FROM bars_1mo
    WHERE open > 0 AND close > 0
)
SELECT
    own.ts AS month, own.quintile, count(*) AS members, avg(own.signal) AS mean_signal,
    count(later.ts) AS survivors, avg((later.close - own.close) / own.close) AS mean_next_ret
FROM months AS own
LEFT JOIN months AS later ON later.ticker = own.ticker AND later.ts = own.ts + INTERVAL 1 MONTH
GROUP BY 1, 2
