-- uses: quoted_trades
SELECT
    ticker, exchange,
    count(*) AS trades,
    count(weight) AS quoted_trades,
    coalesce(sum(weight), 0)::BIGINT AS quoted_volume,
    sum(weight * (ask_price - bid_price)) / nullif(sum(weight), 0) AS quoted_spread,
    sum(weight * cost) / nullif(sum(weight), 0) AS effective_spread,
    sum(weight * cost / midpoint * 10000) / nullif(sum(weight), 0) AS effective_bps
FROM (
    SELECT
        *,
        if(midpoint IS NULL, NULL, size) AS weight,
        if(abs(price - midpoint) < 1e-7, 0, 2 * abs(price - midpoint)) AS cost
    FROM quoted_trades
    WHERE file_name IS NOT NULL
)
GROUP BY 1, 2
