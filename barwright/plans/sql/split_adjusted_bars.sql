-- uses: bars_1d
WITH actions AS (
    SELECT
        ticker, ex_date,
        arg_max(split_ratio, action_id) FILTER (isfinite(split_ratio) AND split_ratio > 0) AS split,
        arg_max(cash_amount, action_id) FILTER (isfinite(cash_amount) AND cash_amount > 0) AS cash
    FROM corporate_actions AS notice
    WHERE ex_date <= (SELECT max(ts) FROM bars_1d WHERE ticker = notice.ticker)
    GROUP BY 1, 2
), dividends AS (
    SELECT
        paid.ticker, paid.ex_date,
        1 - cash * (
            SELECT coalesce(product(split), 1) FROM actions
            WHERE ticker = paid.ticker AND ex_date > prior.ts AND ex_date <= paid.ex_date
        ) / prior.close AS factor
    FROM actions AS paid
    ASOF JOIN (FROM bars_1d WHERE close > 0) AS prior
        ON paid.ticker = prior.ticker AND paid.ex_date > prior.ts
), factored AS (
    SELECT
        *,
        (SELECT coalesce(product(split), 1) FROM actions
            WHERE ticker = bar.ticker AND ex_date > bar.ts) AS split_factor,
        (SELECT coalesce(product(factor), 1) FROM dividends
            WHERE ticker = bar.ticker AND ex_date > bar.ts AND factor > 0) AS dividend_factor
    FROM bars_1d AS bar
)
SELECT
    ts, ticker, open * scale AS open, high * scale AS high, low * scale AS low,
    close * scale AS close, volume * split_factor AS volume, vwap * scale AS vwap, count,
    split_factor, dividend_factor
FROM (SELECT *, dividend_factor / split_factor AS scale FROM factored)
