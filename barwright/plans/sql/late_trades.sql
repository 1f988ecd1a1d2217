-- uses: bar_trades
SELECT
    day AS ts, ticker,
    count(*) FILTER (late) AS late_count,
    first(price ORDER BY ts_ns, seqnum, price) FILTER (NOT late) AS open_before,
    last(price ORDER BY ts_ns, seqnum, price) FILTER (NOT late) AS close_before,
    (sum(size) FILTER (NOT late))::BIGINT AS volume_before,
    {bar_measures}
FROM (
    SELECT
        *,
        (try_cast(regexp_extract(file_name, '^\d{4}-\d\d-\d\d') AS DATE) > day) IS TRUE AS late
    FROM bar_trades
)
GROUP BY 1, 2
HAVING late_count > 0
