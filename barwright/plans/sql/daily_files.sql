SELECT
    *,
    string_split(file_path, '/')[2] AS feed,
    string_split(file_path, '/')[-1] AS file_name
FROM landing_files
WHERE regexp_matches(file_path, '^csv/(trades|tickers)/') AND ends_with(file_path, '.csv.gz')
