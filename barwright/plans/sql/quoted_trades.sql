-- Every eligible trade of both feeds with its quote, if that is usable.
-- uses: accepted_trades, standing_quotes
SELECT
    trade.*,
    if(usable, quote_id, NULL) AS quote_id,
    if(usable, bid_price, NULL) AS bid_price,
    if(usable, ask_price, NULL) AS ask_price,
    if(usable, (bid_price + ask_price) / 2, NULL) AS midpoint
FROM accepted_trades AS trade
ASOF LEFT JOIN standing_quotes AS quote
    ON trade.ticker = quote.ticker AND trade.day = quote.day AND trade.ts_ns > quote.sip_timestamp
WHERE eligible
