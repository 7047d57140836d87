-- uses: executive_summary borough_breakdown daily_trend weather_vs_volume
-- uses: volume_by_temp_category volume_by_precip_category resolution_by_borough complaints_by_weekday
-- uses: type_borough_matrix slowest_types run_quality_checks last_runs
SELECT 'executive_summary' AS dataset, count(*) AS row_count FROM executive_summary
UNION ALL SELECT 'borough_breakdown', count(*) FROM borough_breakdown
UNION ALL SELECT 'daily_trend', count(*) FROM daily_trend
UNION ALL SELECT 'weather_vs_volume', count(*) FROM weather_vs_volume
UNION ALL SELECT 'volume_by_temp_category', count(*) FROM volume_by_temp_category
UNION ALL SELECT 'volume_by_precip_category', count(*) FROM volume_by_precip_category
UNION ALL SELECT 'resolution_by_borough', count(*) FROM resolution_by_borough
UNION ALL SELECT 'complaints_by_weekday', count(*) FROM complaints_by_weekday
UNION ALL SELECT 'type_borough_matrix', count(*) FROM type_borough_matrix
UNION ALL SELECT 'slowest_types', count(*) FROM slowest_types
UNION ALL SELECT 'run_quality_checks', count(*) FROM run_quality_checks
UNION ALL SELECT 'last_runs', count(*) FROM last_runs
