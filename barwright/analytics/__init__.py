"""Market data analytics and data quality checks, implemented as DataFrame transformations.

The number of bars per symbol is bounded regardless of trading activity: at most 1,500 minute bars
and one daily bar per day. Plain window functions are used only on these bounded series. Data that
grows with the number of trades or symbols is pre-aggregated before the shuffle or processed in
range slices.
"""
