-- uses: accepted_trades
SELECT
    ticker, ts_ns, seqnum, day,
    CASE WHEN live_rows = 0 THEN 'file_only' WHEN file_rows = 0 THEN 'live_only' ELSE 'differs' END
        AS finding,
    live_rows, file_rows
FROM (
    SELECT
        ticker, ts_ns, seqnum, day,
        count(message_id) AS live_rows,
        count(file_name) AS file_rows,
        list_sort(list(DISTINCT [price, size, correction]) FILTER (file_name IS NULL)) AS live,
        list_sort(list(DISTINCT [price, size, correction]) FILTER (file_name IS NOT NULL)) AS filed
    FROM accepted_trades
    WHERE day IN (
        SELECT day FROM accepted_trades GROUP BY 1 HAVING count(DISTINCT file_name IS NULL) = 2
    )
    GROUP BY 1, 2, 3, 4
)
WHERE live IS DISTINCT FROM filed
