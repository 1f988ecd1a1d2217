-- uses: bar_trades
SELECT
    level,
    CASE level
        WHEN '5m' THEN time_bucket(INTERVAL 5 MINUTES, ts)
        WHEN '1h' THEN date_trunc('hour', ts)
        ELSE timezone('UTC', timezone('America/New_York', date_trunc(unit, wall_clock)))
    END AS ts,
    ticker, {bar_measures}
FROM bar_trades,
    (VALUES ('5m', NULL), ('1h', NULL), ('1w', 'week'), ('1q', 'quarter')) AS levels (level, unit)
GROUP BY 1, 2, 3
