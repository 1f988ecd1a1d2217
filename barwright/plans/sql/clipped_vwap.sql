-- uses: bar_trades
WITH RECURSIVE passes (ticker, day, rounds, total, kept) AS (
    SELECT ticker, day, 0, count(*), list({price: price, size: size}) FROM bar_trades GROUP BY 1, 2
    UNION ALL
    SELECT ticker, day, rounds + 1, total, remaining
    FROM (
        SELECT *, [t FOR t IN kept IF abs(t.price - mean) <= 3 * deviation + 1e-6] AS remaining
        FROM (
            SELECT
                *,
                list_avg([t.price FOR t IN kept]) AS mean,
                list_stddev_pop([t.price FOR t IN kept]) AS deviation
            FROM passes
        )
    )
    WHERE len(remaining) < len(kept)
)
SELECT
    ticker, day, rounds,
    len(kept) AS kept_trades,
    total - len(kept) AS removed_trades,
    list_max([t.price FOR t IN kept]) AS high,
    list_min([t.price FOR t IN kept]) AS low,
    list_sum([t.price * t.size FOR t IN kept]) / nullif(list_sum([t.size FOR t IN kept]), 0) AS vwap
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY ticker, day)
