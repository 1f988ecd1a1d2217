-- uses: trade_id, trade_reports
SELECT
    seqnum,
    ['A-NYSE', 'B-ARCA', 'C-NASD'][tape] AS tape,
    id, ticker, ts, ts_ns, ts_participant_ns, ts_trf_ns, price,
    trunc(size)::BIGINT AS size,
    replace(conditions::VARCHAR, ' ', '') AS conditions,
    correction,
    market.venue_name AS exchange,
    facility.venue_name AS trf,
    day, is_test
FROM trade_reports
JOIN trade_id USING (raw_id)
JOIN venues AS market ON market.venue_code = exchange
JOIN venues AS facility ON facility.venue_code = trf_id
WHERE file_name IS NOT NULL AND reason IS NULL
