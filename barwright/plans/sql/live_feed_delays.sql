-- uses: accepted_trades
SELECT
    timezone('America/New_York', received_at)::DATE AS day, wait_seconds, count(*) AS trades,
    count(*) FILTER (missed) AS missed_trades,
    sum(if(missed, size, 0)) / nullif(sum(size), 0) AS missed_volume_share
FROM (
    SELECT
        *,
        epoch_us(received_at) >= epoch_us(date_trunc('minute', ts) + to_seconds(60 + wait_seconds))
            AS missed
    FROM accepted_trades, unnest([0, 60, 300, 900, 3600]) AS waits (wait_seconds)
    WHERE eligible AND file_name IS NULL
)
GROUP BY 1, 2
