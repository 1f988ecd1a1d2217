-- The last quote of each symbol and clock, and whether it is usable.
SELECT
    *,
    timezone('America/New_York', timezone('UTC', make_timestamp(sip_timestamp // 1000)))::DATE
        AS day,
    coalesce(isfinite(ask_price) AND 0 < bid_price AND bid_price <= ask_price, false) AS usable
FROM raw_quotes
WHERE ticker IS NOT NULL AND sip_timestamp > 0
QUALIFY quote_id = max(quote_id) OVER (PARTITION BY ticker, sip_timestamp)
