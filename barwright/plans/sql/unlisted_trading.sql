-- uses: bars_1d, stored_snapshots
WITH bars AS (
    SELECT
        ticker, ts AS day, count AS trades, volume,
        (SELECT max(ts) FROM stored_snapshots WHERE ts <= bar.ts) AS snapshot_date
    FROM bars_1d AS bar
), status AS (
    SELECT ticker, ts AS snapshot_date, bool_or(active) AS active
    FROM stored_snapshots
    GROUP BY 1, 2
)
SELECT
    ticker, day, snapshot_date,
    CASE
        WHEN snapshot_date IS NULL THEN 'no_snapshot'
        WHEN NOT active THEN 'inactive'
        ELSE 'absent'
    END AS reason,
    trades, volume
FROM bars LEFT JOIN status USING (ticker, snapshot_date)
WHERE active IS NOT TRUE
