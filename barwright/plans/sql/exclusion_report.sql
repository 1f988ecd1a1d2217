-- uses: trade_reports
SELECT
    file_name,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'invalid') AS invalid_rows,
    count(*) FILTER (fate = 'test') AS test_rows,
    count(*) FILTER (fate = 'corrected') AS corrected_rows,
    count(*) FILTER (fate = 'zero price') AS zero_price_rows,
    count(*) FILTER (fate = 'condition') AS bad_condition_rows,
    count(*) FILTER (fate IS NULL) AS eligible_rows
FROM (
    SELECT
        file_name,
        CASE
            WHEN reason IS NOT NULL THEN 'invalid'
            WHEN is_test THEN 'test'
            WHEN correction <> 0 THEN 'corrected'
            WHEN price = 0 THEN 'zero price'
            WHEN list_has_any(conditions, [4, 5, 13, 15, 16, 22, 29, 30, 32, 33, 38])
                THEN 'condition'
        END AS fate
    FROM trade_reports
    WHERE file_name IS NOT NULL
)
GROUP BY 1
