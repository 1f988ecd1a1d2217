-- The valid reports of real symbols in both feeds, and whether they may enter a bar.
-- uses: trade_reports
SELECT
    * REPLACE (trunc(size)::BIGINT AS size),
    correction = 0 AND price <> 0
        AND NOT list_has_any(conditions, [4, 5, 13, 15, 16, 22, 29, 30, 32, 33, 38]) AS eligible
FROM trade_reports
WHERE reason IS NULL AND NOT is_test
