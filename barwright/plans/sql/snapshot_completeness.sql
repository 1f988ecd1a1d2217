-- uses: stored_snapshots
WITH cells AS (
    UNPIVOT (
        SELECT
            ts, ticker, bool_or(coalesce(COLUMNS(* EXCLUDE (ts, ticker, active))::TEXT, '') <> '')
        FROM stored_snapshots
        GROUP BY 1, 2
    )
    ON COLUMNS(* EXCLUDE (ts, ticker)) INTO NAME field VALUE present
)
SELECT
    ts, field, count(*) AS tickers,
    count(*) FILTER (present) AS filled,
    count(*) FILTER (was_present AND NOT present) AS lost,
    count(*) FILTER (present AND NOT was_present) AS gained
FROM (
    SELECT *, lag(present) OVER (PARTITION BY ticker, field ORDER BY ts) AS was_present FROM cells
)
GROUP BY 1, 2
