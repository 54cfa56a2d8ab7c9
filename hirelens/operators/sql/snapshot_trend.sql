-- Snapshot-to-snapshot changes of the KPI history.
SELECT snapshot_id, snapshot_time,
       (epoch_us(snapshot_time) - epoch_us(lag(snapshot_time) OVER w)) / 3600000000.0 AS hours_since_previous,
       avg_tth_hours - lag(avg_tth_hours) OVER w AS avg_tth_delta,
       median_tth_hours - lag(median_tth_hours) OVER w AS median_tth_delta,
       signed_pct - lag(signed_pct) OVER w AS signed_pct_delta,
       verified_pct - lag(verified_pct) OVER w AS verified_pct_delta
FROM metric_snapshots
WINDOW w AS (ORDER BY snapshot_time, snapshot_id)
