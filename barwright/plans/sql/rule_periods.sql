-- Each distinct rule with its bounds as New York midnights in nanoseconds.
SELECT DISTINCT
    regex, valid_from, valid_to,
    coalesce(epoch_us(timezone('America/New_York', valid_from::TIMESTAMP)), -1e18::BIGINT)
        * 1000::HUGEINT AS from_ns,
    coalesce(epoch_us(timezone('America/New_York', valid_to::TIMESTAMP)), 1e18::BIGINT)
        * 1000::HUGEINT AS to_ns
FROM symbol_rules
