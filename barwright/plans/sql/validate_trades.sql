-- uses: trade_reports
SELECT file_name, ticker, ts_ns AS sip_timestamp, seqnum AS sequence_number, reason
FROM trade_reports
WHERE file_name IS NOT NULL AND reason IS NOT NULL
