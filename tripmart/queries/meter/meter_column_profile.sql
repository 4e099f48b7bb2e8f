SELECT source_file, column_name, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (nonfinite) AS nonfinite_count,
    count(DISTINCT if(is_double AND cell = '-0.0', '0.0', cell)) FILTER (NOT nonfinite) AS distinct_count,
    null_count / row_count AS null_share
FROM (
    SELECT *, ends_with(column_name, '_amount') OR column_name = 'trip_distance' AS is_double,
        is_double AND NOT isfinite(try_cast(cell AS DOUBLE)) AS nonfinite
    FROM (SELECT COLUMNS(*)::VARCHAR FROM meter_trips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
)
GROUP BY source_file, column_name
