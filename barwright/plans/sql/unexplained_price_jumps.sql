-- uses: bars_1d
WITH priced AS (
    FROM bars_1d WHERE isfinite(open) AND open > 0 AND isfinite(close) AND close > 0
), splits AS (
    SELECT ticker, ex_date, arg_max(split_ratio, action_id) AS split
    FROM corporate_actions
    WHERE ticker IS NOT NULL AND ex_date IS NOT NULL AND isfinite(split_ratio) AND split_ratio > 0
    GROUP BY 1, 2
    HAVING split != 1
), announced AS (
    SELECT ticker, ts, min(ex_date) AS ex_date, product(split) AS announced_ratio
    FROM (
        SELECT *, (SELECT min(ts) FROM priced WHERE ticker = own.ticker AND ts >= own.ex_date) AS ts
        FROM splits AS own
    )
    GROUP BY 1, 2
), nights AS (
    SELECT
        night.ticker, prior.ts AS previous_ts, night.ts, ex_date, prior.close AS previous_close,
        night.open, announced_ratio, prior.close / night.open AS implied_ratio,
        night.open / prior.close AS rise,
        greatest(implied_ratio, rise) AS move,
        greatest(implied_ratio / announced_ratio, rise * announced_ratio) AS unexplained
    FROM (FROM priced FULL JOIN announced USING (ticker, ts)) AS night
    ASOF LEFT JOIN priced AS prior
        ON night.ticker = prior.ticker AND coalesce(night.ts, night.ex_date) > prior.ts
)
SELECT
    * EXCLUDE (rise, move, unexplained),
    CASE
        WHEN announced_ratio IS NULL THEN 'unannounced'
        WHEN move IS NULL THEN 'no_prices'
        WHEN unexplained <= move AND unexplained < 1.4 THEN 'confirmed'
        WHEN move < 1.4 THEN 'not_shown'
        ELSE 'other_ratio'
    END AS finding
FROM nights
WHERE announced_ratio IS NOT NULL OR move >= 1.4
