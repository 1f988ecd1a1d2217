-- Every report of both feeds with its defaults, why it is invalid, and if it is of a test symbol.
-- uses: rule_periods
WITH delivered AS (
    SELECT * FROM raw_trades
    UNION ALL BY NAME
    SELECT * FROM live_trades
), filled AS (
    SELECT
        file_name, message_id, received_at,
        {
            ticker: ticker, conditions: conditions, correction: correction, exchange: exchange,
            id: id, participant_timestamp: participant_timestamp, price: price,
            sequence_number: sequence_number, sip_timestamp: sip_timestamp, size: size, tape: tape,
            trf_id: trf_id, trf_timestamp: trf_timestamp
        } AS as_delivered,
        coalesce(ticker, '') AS ticker,
        coalesce(conditions, []) AS conditions,
        coalesce(correction, 0)::SMALLINT AS correction,
        coalesce(exchange, 0)::SMALLINT AS exchange,
        coalesce(id, '') AS raw_id,
        coalesce(participant_timestamp, 0) AS ts_participant_ns,
        coalesce(price, 0) AS price,
        coalesce(sequence_number, 0) AS seqnum,
        coalesce(sip_timestamp, 0) AS ts_ns,
        coalesce(size, 0) AS size,
        coalesce(tape, 0) AS tape,
        coalesce(trf_id, 0) AS trf_id,
        coalesce(trf_timestamp, 0) AS ts_trf_ns
    FROM delivered
)
SELECT
    *,
    make_timestamp(ts_ns // 1000 - (ts_ns % 1000 < 0)::INT) AS ts,
    timezone('America/New_York', timezone('UTC', ts)) AS wall_clock,
    wall_clock::DATE AS day,
    CASE
        WHEN tape NOT IN (1, 2, 3) THEN 'tape'
        WHEN NOT (exchange BETWEEN 0 AND 21 OR exchange = 62) THEN 'venue'
        WHEN NOT (trf_id BETWEEN 0 AND 21 OR trf_id = 62) THEN 'venue'
        WHEN NOT isfinite(size) OR size < 0 OR size >= 4294967296 THEN 'size'
        WHEN NOT isfinite(price) THEN 'price'
        WHEN least(seqnum, ts_ns, ts_participant_ns, ts_trf_ns) < 0 THEN 'range'
        WHEN correction NOT BETWEEN 0 AND 255 THEN 'range'
        WHEN len([c FOR c IN conditions IF c IS NULL OR c NOT BETWEEN 0 AND 255]) > 0 THEN 'range'
    END AS reason,
    EXISTS (
        SELECT 1 FROM rule_periods
        WHERE regexp_matches(ticker, regex) AND from_ns < ts_ns AND ts_ns < to_ns
    ) AS is_test
FROM filled
