-- uses: rule_periods
WITH real_quotes AS (
    SELECT
        *,
        timezone('America/New_York', timezone('UTC', make_timestamp(sip_timestamp // 1000)))::DATE
            AS day,
        coalesce(isfinite(bid_price) AND 0 < ask_price AND ask_price <= bid_price, false) AS stuck
    FROM raw_quotes
    WHERE ticker IS NOT NULL AND sip_timestamp > 0 AND NOT EXISTS (
        SELECT 1 FROM rule_periods
        WHERE regexp_matches(ticker, regex) AND from_ns < sip_timestamp AND sip_timestamp < to_ns
    )
), runs AS (
    SELECT
        *,
        count_if(NOT stuck)
            OVER (PARTITION BY ticker, day ORDER BY sip_timestamp DESC, quote_id DESC) AS run
    FROM real_quotes
)
SELECT
    ticker, day,
    min(sip_timestamp) AS start_ns,
    min(sip_timestamp) FILTER (NOT stuck) AS end_ns,
    if(bool_or(stuck AND bid_price > ask_price), 'crossed', 'locked') AS kind,
    count(*) FILTER (stuck) AS quotes,
    max(bid_price - ask_price) FILTER (stuck) AS max_cross,
    first(bid_exchange ORDER BY sip_timestamp, quote_id) AS bid_exchange,
    first(ask_exchange ORDER BY sip_timestamp, quote_id) AS ask_exchange
FROM runs
GROUP BY ticker, day, run
HAVING bool_or(stuck)
