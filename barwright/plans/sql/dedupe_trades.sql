-- uses: trade_reports
SELECT
    report.ticker, report.sip_timestamp, report.sequence_number, report.exchange, report.id,
    report.price, report.size, file_name, copies
FROM (
    SELECT as_delivered AS report, min(file_name) AS file_name, count(*) AS copies
    FROM trade_reports
    WHERE file_name IS NOT NULL AND reason IS NULL
    GROUP BY as_delivered
)
