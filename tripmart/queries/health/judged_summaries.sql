-- Every run's summary, typed, with the names of its broken fields.
WITH objects AS (
    SELECT run_id, site_id, CASE WHEN json_type(try_cast(summary AS JSON)) = 'OBJECT' THEN summary END AS body
    FROM run_history
),
fields AS (
    SELECT *, body ->> 'run_utc' AS run_text, json_type(body, 'processing_duration_seconds') AS duration_type,
        list_transform(
            json_extract_string(body, ['$.bronze_batch_rows', '$.silver_rows', '$.gold_rows',
                '$.upsert.incoming_valid_unique_trips', '$.upsert.incoming_filtered_or_duplicate_rows']),
            lambda cell: if(regexp_full_match(cell, '0|[1-9]\d*'), try_cast(cell AS BIGINT), NULL)) AS counts
    FROM objects
),
typed AS (
    SELECT run_id, site_id, body, duration_type,
        CASE WHEN regexp_full_match(
                run_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
             THEN make_timestamp(epoch_us(try_cast(run_text AS TIMESTAMPTZ))) END AS run_utc,
        body ->> 'source_sha256' AS source_sha256, counts[1] AS bronze_batch_rows, counts[2] AS silver_rows,
        counts[3] AS gold_rows, counts[4] AS valid_trips, counts[5] AS filtered_rows,
        CASE WHEN duration_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN try_cast(body ->> 'processing_duration_seconds' AS DOUBLE) END AS duration_seconds
    FROM fields
)
SELECT * EXCLUDE (duration_type),
    if(body IS NULL, ['summary'], list_filter([
        if(run_utc IS NULL, 'run_utc', NULL),
        if(bronze_batch_rows IS NULL, 'bronze_batch_rows', NULL),
        if(silver_rows IS NULL, 'silver_rows', NULL),
        if(gold_rows IS NULL, 'gold_rows', NULL),
        if(valid_trips IS NULL OR filtered_rows IS NULL, 'upsert', NULL),
        if(coalesce(duration_type, 'NULL') = 'NULL' OR (isfinite(duration_seconds) AND duration_seconds >= 0),
            NULL, 'processing_duration_seconds')
    ], lambda name: name IS NOT NULL)) AS broken
FROM typed
