-- uses: dated_snapshots
SELECT DISTINCT
    ticker, ts, is_test AS loose_match,
    EXISTS (
        SELECT 1 FROM symbol_rules
        WHERE coalesce(valid_from < ts, true) AND coalesce(ts < valid_to, true)
            AND regexp_full_match(ticker, '(' || regex || ')(' || concat_ws('|',
                'p', 'p[A-Z]', '\.[A-Z]', '\.WS\.[A-Z]', '\.WD', 'p\.WD', '\.CL', '\.[A-Z]CL',
                'p\.CL', 'p\.[A-Z]CL', 'p[A-Z]w', '\.EC', '\.PP', '\.CV', '\.[A-Z]CV', 'p[A-Z]\.CV',
                'p[A-Z]\.WD', 'r', 'w', 'rw', 'pw', 'rpw', '\.Aw', '\.WSw'
            ) || ')?')
    ) AS exact_match
FROM dated_snapshots
