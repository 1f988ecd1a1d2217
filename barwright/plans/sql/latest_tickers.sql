-- uses: stored_snapshots
SELECT ts, min(ts) OVER (PARTITION BY ticker) AS first_seen, * EXCLUDE (ts)
FROM (SELECT ts, ticker, max(COLUMNS(* EXCLUDE (ts, ticker))) FROM stored_snapshots GROUP BY 1, 2)
QUALIFY ts = max(ts) OVER (PARTITION BY ticker)
