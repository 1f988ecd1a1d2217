-- uses: daily_files
SELECT
    feed, file_name, min(file_path) AS file_path,
    count(DISTINCT entry_id) FILTER (load_status = 'started') AS attempts
FROM daily_files LEFT JOIN load_log USING (feed, file_name)
GROUP BY feed, file_name
HAVING count(*) FILTER (load_status = 'done') = 0
