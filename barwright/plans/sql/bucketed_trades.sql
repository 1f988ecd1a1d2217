-- Every eligible trade of both feeds once per standard level, with its bucket's starting instant.
-- uses: accepted_trades
SELECT
    * REPLACE (
        CASE level
            WHEN 'agg1s' THEN date_trunc('second', ts)
            WHEN 'agg1m' THEN date_trunc('minute', ts)
            WHEN 'agg30m' THEN time_bucket(INTERVAL 30 MINUTES, ts)
            ELSE timezone('UTC', timezone('America/New_York', date_trunc(unit, wall_clock)))
        END AS ts
    )
FROM accepted_trades, (
    VALUES ('agg1s', NULL), ('agg1m', NULL), ('agg30m', NULL),
        ('agg1d', 'day'), ('agg1mo', 'month'), ('agg1y', 'year')
) AS levels (level, unit)
WHERE eligible
