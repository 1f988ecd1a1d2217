-- uses: bar_trades
WITH cells AS (
    SELECT
        day,
        coalesce(['A-NYSE', 'B-ARCA', 'C-NASD'][tape], 'ALL') AS tape,
        coalesce(venue_name, 'ALL') AS venue,
        count(*) AS trades, sum(size)::BIGINT AS volume, sum(price * size) AS liquidity
    FROM bar_trades JOIN venues ON venue_code = exchange
    GROUP BY day, CUBE (bar_trades.tape, venue_name)
)
SELECT cells.*, cells.volume / nullif(total.volume, 0) AS volume_share
FROM cells JOIN cells AS total USING (day, tape)
WHERE total.venue = 'ALL'
