-- uses: stored_snapshots
WITH RECURSIVE sightings AS (
    SELECT ticker, nullif(composite_figi, '') AS security, min(ts) AS since, max(ts) AS until
    FROM stored_snapshots
    WHERE ticker <> ''
    GROUP BY 1, 2
), reachable (ticker, relative) AS (
    SELECT ticker, ticker FROM sightings
    UNION
    SELECT reachable.ticker, far.ticker
    FROM reachable
    JOIN sightings AS near ON near.ticker = relative
    JOIN sightings AS far ON far.security = near.security
)
SELECT
    reachable.ticker,
    min(relative) AS lineage,
    count(DISTINCT relative) AS lineage_size,
    count(DISTINCT security) AS securities,
    min(since) FILTER (relative = reachable.ticker) AS first_seen,
    max(until) FILTER (relative = reachable.ticker) AS last_seen
FROM reachable JOIN sightings ON sightings.ticker = relative
GROUP BY 1
