-- Every attempt with its time in UTC, which is null unless the text names its offset.
SELECT *, coalesce(status IN ('success', 'failed'), false) AS known_status,
    CASE WHEN regexp_full_match(run_utc, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
         THEN make_timestamp(epoch_us(try_cast(run_utc AS TIMESTAMPTZ))) END AS attempt_utc
FROM run_attempts
