-- uses: gate_summaries
SELECT run_time, total_records, max_magnitude, freshness_lag_hours, overall_status,
       freshness_status, anomaly_status, quality_status, overall_status <> 'FAILED' AS passed
FROM gate_summaries
