-- uses: stored_snapshots
WITH daily AS (
    SELECT
        ticker, ts,
        {
            active: max(active), name: max(name), primary_exchange: max(primary_exchange),
            cik: max(cik), composite_figi: max(composite_figi), sic_code: max(sic_code),
            weighted_shares_outstanding: max(weighted_shares_outstanding)
        } AS tracked
    FROM stored_snapshots
    GROUP BY 1, 2
), runs AS (
    SELECT ticker, tracked, min(ts) AS valid_from, count(*) AS snapshots
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY ticker ORDER BY ts)
                - row_number() OVER (PARTITION BY ticker, tracked ORDER BY ts) AS run
        FROM daily
    )
    GROUP BY ticker, tracked, run
)
SELECT
    ticker, (row_number() OVER by_date)::INT AS version, valid_from,
    lead(valid_from) OVER by_date AS valid_to, snapshots, tracked.*
FROM runs
WINDOW by_date AS (PARTITION BY ticker ORDER BY valid_from)
