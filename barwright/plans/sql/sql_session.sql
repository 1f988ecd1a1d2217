-- uses: stored_trades, bucketed_trades, filed_snapshots
WITH stages AS (
    SELECT 1 AS stage, (SELECT max(file_name) FROM raw_trades) AS held_trades,
        (SELECT max(file_name) FROM raw_tickers) AS held_tickers
    UNION ALL
    SELECT 2, '', ''
)
SELECT
    stage, 'trades' AS view_name, ticker, count(*) AS row_count, max(day) AS last_day,
    sum(size)::BIGINT AS volume
FROM stored_trades JOIN stages ON file_name <> held_trades
GROUP BY ALL
UNION ALL
SELECT
    stage, level, ticker, count(DISTINCT ts),
    timezone('America/New_York', timezone('UTC', max(ts)))::DATE, sum(size)::BIGINT
FROM bucketed_trades JOIN stages ON file_name <> held_trades
GROUP BY 1, 2, 3
UNION ALL
SELECT stage, 'tickers', ticker, count(*), max(ts), NULL
FROM filed_snapshots JOIN stages ON file_name <> held_tickers
WHERE NOT is_test
    AND coalesce(sic_code, 0) BETWEEN 0 AND 65535
    AND coalesce(total_employees, 0) BETWEEN 0 AND 4294967295
GROUP BY 1, 2, 3
