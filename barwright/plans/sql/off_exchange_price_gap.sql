-- uses: bar_trades
WITH on_exchange AS (
    SELECT ticker, ts_ns, last(price ORDER BY seqnum, price) AS price
    FROM bar_trades
    WHERE exchange <> 4
    GROUP BY 1, 2
)
SELECT
    own.ticker, own.ts_ns, seqnum, own.price, size,
    if(own.ts_ns - latest.ts_ns <= 60000000000, latest.price, NULL) AS reference_price,
    if(reference_price IS NULL, NULL, own.ts_ns - latest.ts_ns) AS age_ns,
    own.price - reference_price AS gap
FROM (SELECT * FROM bar_trades WHERE exchange = 4) AS own
ASOF LEFT JOIN on_exchange AS latest ON own.ticker = latest.ticker AND own.ts_ns >= latest.ts_ns
