-- uses: quoted_trades
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY ticker, day ORDER BY ts_ns, seqnum, price) AS place
    FROM quoted_trades
    WHERE file_name IS NOT NULL
), prints AS (
    SELECT DISTINCT ticker, day, place, price FROM numbered
), ticks AS (
    SELECT own.ticker, own.day, own.place, arg_max(other.price, other.place) AS other_price
    FROM prints AS own JOIN prints AS other USING (ticker, day)
    WHERE other.place < own.place AND other.price <> own.price
    GROUP BY ALL
), compared AS (
    SELECT *, abs(price - midpoint) >= 1e-7 AS by_quote, if(by_quote, midpoint, other_price) AS mark
    FROM numbered LEFT JOIN ticks USING (ticker, day, place)
)
SELECT
    ticker, ts_ns, seqnum, price, size, bid_price, ask_price,
    CASE WHEN price > mark THEN 'buy' WHEN price < mark THEN 'sell' ELSE 'unsigned' END AS side,
    CASE WHEN by_quote THEN 'quote' WHEN mark IS NOT NULL THEN 'tick' ELSE 'none' END AS basis
FROM compared
