-- Amounts are ranked as decimals, so that the order of a floating-point sum decides no tie.
-- uses: bars_1d
WITH candidates AS (
    SELECT
        date_trunc('month', ts)::DATE AS month, ticker, count(*) AS days,
        median(liquidity) AS median_liquidity
    FROM bars_1d
    GROUP BY 1, 2
    HAVING days >= 10
), chosen AS (
    SELECT
        month, ticker,
        row_number() OVER (
            PARTITION BY month ORDER BY median_liquidity::DECIMAL(38, 6) DESC, ticker
        )::INT AS place,
        days, median_liquidity
    FROM candidates
    QUALIFY place <= ceil(count(*) OVER (PARTITION BY month) / 5)
)
SELECT chosen.*, earlier.ticker IS NULL AS is_new
FROM chosen
LEFT JOIN chosen AS earlier
    ON earlier.ticker = chosen.ticker AND earlier.month = chosen.month - INTERVAL 1 MONTH
