-- uses: daily_returns
SELECT
    day, if(ret > 0, 'gainer', 'loser') AS side,
    row_number() OVER (PARTITION BY day, side ORDER BY abs(ret) DESC, volume DESC, ticker)::INT
        AS place,
    ticker, close, volume, ret
FROM daily_returns
WHERE ret <> 0
QUALIFY place <= 10
