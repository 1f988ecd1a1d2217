-- uses: quoted_trades, standing_quotes
SELECT
    ticker, exchange,
    count(*) AS trades,
    count(weight) AS measured_trades,
    coalesce(sum(weight), 0)::BIGINT AS measured_volume,
    sum(weight * to_bps * (price - midpoint)) / nullif(sum(weight), 0) AS effective_bps,
    sum(weight * to_bps * (price - later_midpoint)) / nullif(sum(weight), 0) AS realized_bps,
    sum(weight * to_bps * (later_midpoint - midpoint)) / nullif(sum(weight), 0) AS impact_bps
FROM (
    SELECT
        trade.*,
        (later.bid_price + later.ask_price) / 2 AS later_midpoint,
        if(later.usable AND abs(price - midpoint) >= 1e-7, size, NULL) AS weight,
        20000 / midpoint * sign(price - midpoint) AS to_bps
    FROM (FROM quoted_trades WHERE file_name IS NOT NULL) AS trade
    ASOF LEFT JOIN standing_quotes AS later
        ON trade.ticker = later.ticker AND trade.day = later.day
        AND trade.ts_ns > later.sip_timestamp - 300000000000
)
GROUP BY 1, 2
