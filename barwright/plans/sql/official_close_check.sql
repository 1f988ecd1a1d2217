-- uses: session_bars, stored_trades
WITH official AS (
    SELECT
        ticker, day, count(*) AS prints,
        last(price ORDER BY ts_ns, seqnum, price) AS official_close
    FROM stored_trades
    WHERE list_contains(conditions, 15) AND correction = 0 AND price > 0
    GROUP BY 1, 2
)
SELECT official.*, close AS last_price, (close - official_close) / official_close AS gap
FROM official
LEFT JOIN (SELECT * FROM session_bars WHERE session = 'regular') USING (ticker, day)
