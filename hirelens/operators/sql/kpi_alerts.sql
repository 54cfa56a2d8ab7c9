-- Alert rules evaluated against the current KPIs and the data age at the extract clock.
WITH counts AS (
  SELECT count(*) AS total, count(offer_signed_time) AS signed,
         count(*) FILTER (WHERE verification_status = 'verified') AS verified,
         count(*) FILTER (WHERE tamper_detected = 1) AS tampered,
         max(application_time) AS latest
  FROM hiring_events),
h AS (
  SELECT sign(us) * ((abs(us) + 18000000) // 36000000) AS hund
  FROM (SELECT epoch_us(offer_signed_time) - epoch_us(application_time) AS us
        FROM hiring_events e
        WHERE application_time IS NOT NULL AND offer_signed_time IS NOT NULL
          AND EXISTS (SELECT 1 FROM candidates c WHERE c.candidate_id = e.candidate_id))),
s AS (SELECT avg(hund::DECIMAL(38,6)) AS a, median(hund) AS m, min(hund) AS lo, max(hund) AS hi FROM h),
c AS (SELECT max(received_at) AS as_of FROM application_intake),
k AS (
  SELECT 'avg_tth_hours' AS metric_key, round_even(a / 100, 1)::DOUBLE AS v FROM s UNION ALL
  SELECT 'median_tth_hours', round_even(m::DECIMAL(38,6) / 100, 1)::DOUBLE FROM s UNION ALL
  SELECT 'fastest_hrs', round_even(lo::DECIMAL(38,6) / 100, 1)::DOUBLE FROM s UNION ALL
  SELECT 'slowest_hrs', round_even(hi::DECIMAL(38,6) / 100, 1)::DOUBLE FROM s UNION ALL
  SELECT 'signed_pct', round_even(100 * signed::DECIMAL(38,10) / nullif(total, 0), 1)::DOUBLE FROM counts UNION ALL
  SELECT 'verified_pct', round_even(100 * verified::DECIMAL(38,10) / nullif(total, 0), 1)::DOUBLE FROM counts UNION ALL
  SELECT 'tampered_count', tampered::DOUBLE FROM counts UNION ALL
  SELECT 'hours_since', coalesce(sign(epoch_us(as_of) - epoch_us(latest))
                                 * ((abs(epoch_us(as_of) - epoch_us(latest)) + 180000000) // 360000000) / 10.0,
                                 9999.0)::DOUBLE FROM counts, c)
SELECT r.rule_id, r.metric_key, k.v AS value, r.comparator, r.threshold,
       coalesce(CASE r.comparator WHEN '>' THEN k.v > r.threshold WHEN '<' THEN k.v < r.threshold
                                  WHEN '>=' THEN k.v >= r.threshold WHEN '<=' THEN k.v <= r.threshold
                                  WHEN '=' THEN k.v = r.threshold END, false) AS breached,
       r.action
FROM alert_rules r LEFT JOIN k ON r.metric_key = k.metric_key
