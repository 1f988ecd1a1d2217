-- uses: bar_trades, bars_30m
WITH grid AS (
    SELECT
        ticker,
        timezone('UTC', timezone('America/New_York', day + to_minutes(570 + 30 * slot))) AS ts
    FROM (SELECT DISTINCT ticker, day FROM bar_trades), range(13) AS slots (slot)
)
SELECT
    grid.ticker, grid.ts,
    if(bar.ts = grid.ts, open, close) AS open,
    if(bar.ts = grid.ts, high, close) AS high,
    if(bar.ts = grid.ts, low, close) AS low,
    close,
    if(bar.ts = grid.ts, volume, 0) AS volume,
    if(bar.ts = grid.ts, count, 0) AS count,
    bar.ts IS DISTINCT FROM grid.ts AS filled
FROM grid ASOF LEFT JOIN bars_30m AS bar ON grid.ticker = bar.ticker AND grid.ts >= bar.ts
