-- uses: layer_counts_per_load
SELECT * RENAME (started_at_utc AS run_utc), 'SUCCEEDED' AS status FROM layer_counts_per_load WHERE silver_rows > 0
