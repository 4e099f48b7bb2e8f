-- uses: site_layers, cross_layer_checks
SELECT site_id, names IS NULL AS published, coalesce(names, '') AS failed_checks,
    if(published, silver_rows, 0) AS silver_rows, if(published, gold_rows, 0) AS gold_rows
FROM site_layers
LEFT JOIN (
    SELECT site_id, string_agg(check_name, ',' ORDER BY check_name) AS names FROM cross_layer_checks GROUP BY site_id
) USING (site_id)
