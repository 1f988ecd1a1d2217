-- uses: accepted_trades
WITH arrival_days AS (
    SELECT timezone('America/New_York', timezone('UTC', arrival))::DATE AS day
    FROM (SELECT make_timestamp(epoch_us(received_at)) AS arrival FROM live_trades)
), heard AS (
    SELECT DISTINCT day, date_trunc('minute', ts) AS minute
    FROM accepted_trades
    WHERE file_name IS NULL
), filed AS (
    SELECT day, date_trunc('minute', ts) AS minute
    FROM accepted_trades
    WHERE file_name IS NOT NULL
        AND day BETWEEN (SELECT min(day) FROM arrival_days) AND (SELECT max(day) FROM arrival_days)
)
SELECT
    filed.day, min(filed.minute) AS first_minute, max(filed.minute) AS last_minute,
    count(*) AS missed_trades
FROM filed ASOF LEFT JOIN heard ON filed.day = heard.day AND filed.minute >= heard.minute
WHERE filed.minute IS DISTINCT FROM heard.minute
GROUP BY filed.day, heard.minute
