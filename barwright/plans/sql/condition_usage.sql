-- uses: stored_trades
SELECT
    month, condition_code, count(*) AS trades, sum(size)::BIGINT AS volume,
    count(*) / any_value(month_trades) AS trade_share,
    condition_code IN (4, 5, 13, 15, 16, 22, 29, 30, 32, 33, 38) AS excluded
FROM (
    SELECT
        *, unnest(if(conditions = [], [-1], list_distinct(conditions)))::SMALLINT AS condition_code
    FROM (
        SELECT
            date_trunc('month', day)::DATE AS month, conditions, size,
            count(*) OVER (PARTITION BY date_trunc('month', day)) AS month_trades
        FROM stored_trades
    )
)
GROUP BY 1, 2
