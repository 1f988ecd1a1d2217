-- uses: filed_snapshots
SELECT * EXCLUDE (file_name) FROM filed_snapshots
