-- uses: bar_trades
WITH ticks AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        nullif(sign(price - lag(price) OVER in_order), 0) AS tick
    FROM bar_trades
    WINDOW in_order AS (PARTITION BY ticker, day ORDER BY ts_ns, seqnum, price)
), signed AS (
    SELECT *, last_value(tick IGNORE NULLS) OVER (PARTITION BY ticker, day ORDER BY place) AS side
    FROM ticks
)
SELECT
    ticker, time_bucket(INTERVAL 30 MINUTES, ts) AS ts,
    sum(if(side > 0, size, 0))::BIGINT AS buy_volume,
    sum(if(side < 0, size, 0))::BIGINT AS sell_volume,
    sum(if(side IS NULL, size, 0))::BIGINT AS unsigned_volume,
    (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance
FROM signed
GROUP BY 1, 2
