-- uses: stored_snapshots, stored_trades
WITH delivered AS (
    SELECT
        day, 'trade' AS kind,
        try_cast(regexp_extract(file_name, '^\d{4}-\d\d-\d\d') AS DATE) AS filed
    FROM stored_trades
    UNION ALL
    SELECT ts, 'snapshot', NULL FROM stored_snapshots
), span AS (
    SELECT min(dated) AS first_day, max(dated) AS last_day
    FROM (SELECT if(kind = 'trade', filed, day) AS dated FROM delivered)
)
SELECT
    day,
    count(*) FILTER (kind = 'trade') AS trades,
    count(*) FILTER (filed = day) AS on_time_trades,
    count(*) FILTER (filed < day) AS early_trades,
    count(*) FILTER (filed > day) AS late_trades,
    max(filed) AS last_filed,
    count(*) FILTER (kind = 'snapshot') AS snapshots,
    isodow(day) > 5 AS weekend
FROM (
    FROM delivered
    UNION ALL
    SELECT first_day + unnest(generate_series(0, last_day - first_day))::INT, NULL, NULL FROM span
)
GROUP BY 1
