SELECT file_id, file_name, sha256(content) AS source_sha256, strlen(content) AS source_byte_count,
    if(content IS NULL, NULL, first_value(file_id) OVER (PARTITION BY content ORDER BY arrived_at_utc, file_id))
        AS first_file_id
FROM inbox_files
