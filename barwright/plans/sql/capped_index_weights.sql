-- Each pass caps what exceeds the limit and scales the others up to fill the rest.
-- uses: market_cap_daily
WITH RECURSIVE passes (day, cap, at_cap, uncapped) AS (
    SELECT day, 5 / count(*), 0::BIGINT, list(market_cap)
    FROM market_cap_daily
    WHERE market_cap IS NOT NULL
    GROUP BY 1
    UNION ALL
    SELECT day, cap, at_cap + len(uncapped) - len(remaining), remaining
    FROM (
        SELECT *, [value FOR value IN uncapped IF value * scale <= cap] AS remaining
        FROM (SELECT *, (1 - at_cap * cap) / list_sum(uncapped) AS scale FROM passes)
    )
    WHERE len(remaining) < len(uncapped)
), settled AS (
    SELECT day, cap, arg_max((1 - at_cap * cap) / list_sum(uncapped), at_cap) AS scale
    FROM passes
    GROUP BY 1, 2
)
SELECT
    day, ticker, market_cap,
    market_cap / sum(market_cap) OVER (PARTITION BY day) AS raw_weight,
    least(cap, market_cap * scale) AS weight
FROM market_cap_daily JOIN settled USING (day)
WHERE market_cap IS NOT NULL
