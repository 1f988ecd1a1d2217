-- uses: standing_quotes, rule_periods
WITH stretches AS (
    SELECT
        *,
        lead(sip_timestamp) OVER (PARTITION BY ticker ORDER BY sip_timestamp) AS next_ns,
        epoch_us(timezone('America/New_York', day + TIME '09:30')) * 1000::HUGEINT AS opens_ns,
        epoch_us(timezone('America/New_York', day + TIME '16:00')) * 1000::HUGEINT AS closes_ns,
        least(next_ns, closes_ns) - greatest(sip_timestamp, opens_ns) AS elapsed
    FROM standing_quotes
    WHERE NOT EXISTS (
        SELECT 1 FROM rule_periods
        WHERE regexp_matches(ticker, regex) AND from_ns < sip_timestamp AND sip_timestamp < to_ns
    )
), sides AS (
    SELECT *, 'bid' AS side, bid_exchange AS exchange, bid_size AS size FROM stretches
    UNION ALL
    SELECT *, 'ask', ask_exchange, ask_size FROM stretches
)
SELECT
    ticker, side, exchange,
    count(*) AS quotes,
    sum(elapsed)::BIGINT AS best_ns,
    sum(coalesce(size, 0)::DOUBLE * elapsed) / sum(elapsed) AS mean_size,
    sum(elapsed) / sum(sum(elapsed)) OVER (PARTITION BY ticker, side) AS time_share
FROM sides
WHERE usable AND elapsed > 0
GROUP BY 1, 2, 3
