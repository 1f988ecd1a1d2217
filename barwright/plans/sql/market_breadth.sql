-- uses: daily_returns
SELECT *, (sum(advancers - decliners) OVER (ORDER BY day))::BIGINT AS ad_line
FROM (
    SELECT
        day,
        count(*) FILTER (close > previous_close) AS advancers,
        count(*) FILTER (close < previous_close) AS decliners,
        count(*) FILTER (close = previous_close) AS unchanged,
        sum(if(close > previous_close, volume, 0))::BIGINT AS up_volume,
        sum(if(close < previous_close, volume, 0))::BIGINT AS down_volume,
        median(ret) AS median_ret
    FROM daily_returns
    GROUP BY 1
)
