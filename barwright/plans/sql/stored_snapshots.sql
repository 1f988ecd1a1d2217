-- uses: dated_snapshots
SELECT
    ts,
    ticker,
    coalesce(active, false) AS active,
    coalesce(COLUMNS(['name', 'primary_exchange']), ''),
    list_date,
    coalesce(COLUMNS([
        'delisted_utc', 'description', 'homepage_url', 'address1', 'address2', 'city', 'state',
        'country', 'postal_code', 'icon_url', 'logo_url', 'accent_color', 'light_color',
        'dark_color', 'cik', 'composite_figi', 'phone_number', 'share_class_figi'
    ]), ''),
    share_class_shares_outstanding,
    sic_code,
    coalesce(sic_description, '') AS sic_description,
    total_employees,
    weighted_shares_outstanding
FROM dated_snapshots
WHERE NOT is_test
    AND coalesce(sic_code, 0) BETWEEN 0 AND 65535
    AND coalesce(total_employees, 0) BETWEEN 0 AND 4294967295
