-- uses: stored_snapshots
WITH dates AS (
    SELECT ts, lag(ts) OVER (ORDER BY ts) AS previous_ts FROM stored_snapshots GROUP BY ts
), listed AS (
    SELECT ticker, list(DISTINCT ts) AS days FROM stored_snapshots WHERE active GROUP BY 1
)
SELECT
    ticker, ts, previous_ts,
    CASE
        WHEN NOT list_contains(days, ts) THEN 'removed'
        WHEN ts = list_min(days) THEN 'added'
        ELSE 'returned'
    END AS change
FROM listed, dates
WHERE list_contains(days, ts) <> list_contains(days, previous_ts)
