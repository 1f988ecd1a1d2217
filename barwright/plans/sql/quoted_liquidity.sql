-- uses: standing_quotes, rule_periods
WITH real_quotes AS (
    SELECT *, lead(sip_timestamp) OVER (PARTITION BY ticker ORDER BY sip_timestamp) AS next_ns
    FROM standing_quotes
    WHERE NOT EXISTS (
        SELECT 1 FROM rule_periods
        WHERE regexp_matches(ticker, regex) AND from_ns < sip_timestamp AND sip_timestamp < to_ns
    )
), stretches AS (
    SELECT
        *,
        epoch_us(timezone('America/New_York', day + opens)) * 1000::HUGEINT AS opens_ns,
        epoch_us(timezone('America/New_York', day + closes)) * 1000::HUGEINT AS closes_ns,
        least(next_ns, closes_ns) - greatest(sip_timestamp, opens_ns) AS elapsed,
        if(usable, elapsed, NULL) AS weight
    FROM real_quotes, (
        VALUES ('pre', INTERVAL '00:00:00', INTERVAL '09:30:00'),
            ('regular', INTERVAL '09:30:00', INTERVAL '16:00:00'),
            ('post', INTERVAL '16:00:00', INTERVAL '24:00:00')
    ) AS sessions (session, opens, closes)
)
SELECT
    ticker, day, session,
    sum(if(usable, elapsed, 0))::BIGINT AS usable_ns,
    sum(if(usable, 0, elapsed))::BIGINT AS unusable_ns,
    sum(weight * (ask_price - bid_price)) / sum(weight) AS spread,
    sum(weight * 20000 * (ask_price - bid_price) / (ask_price + bid_price)) / sum(weight)
        AS spread_bps,
    sum(weight * (coalesce(bid_size, 0)::DOUBLE + coalesce(ask_size, 0))) / sum(weight) AS depth
FROM stretches
WHERE elapsed > 0
GROUP BY 1, 2, 3
