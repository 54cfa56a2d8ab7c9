-- One-row KPI summary: counts over all rows, durations over known candidates with both times.
WITH counts AS (
  SELECT count(*)::BIGINT AS total_candidates,
         count(offer_signed_time)::BIGINT AS signed_count,
         count(*) FILTER (WHERE verification_status = 'verified')::BIGINT AS verified_count,
         count(*) FILTER (WHERE tamper_detected = 1)::BIGINT AS tampered_count
  FROM hiring_events),
h AS (
  SELECT sign(us) * ((abs(us) + 18000000) // 36000000) AS hund
  FROM (SELECT epoch_us(offer_signed_time) - epoch_us(application_time) AS us
        FROM hiring_events e
        WHERE application_time IS NOT NULL AND offer_signed_time IS NOT NULL
          AND EXISTS (SELECT 1 FROM candidates c WHERE c.candidate_id = e.candidate_id))),
stats AS (
  SELECT avg(hund::DECIMAL(38,6)) AS a, median(hund) AS m, min(hund) AS lo, max(hund) AS hi FROM h)
SELECT total_candidates, signed_count, verified_count, tampered_count,
       round_even(100 * signed_count::DECIMAL(38,10) / nullif(total_candidates, 0), 1)::DOUBLE AS signed_pct,
       round_even(100 * verified_count::DECIMAL(38,10) / nullif(total_candidates, 0), 1)::DOUBLE AS verified_pct,
       round_even(a / 100, 1)::DOUBLE AS avg_tth_hours,
       round_even(m::DECIMAL(38,6) / 100, 1)::DOUBLE AS median_tth_hours,
       round_even(lo::DECIMAL(38,6) / 100, 1)::DOUBLE AS fastest_hrs,
       round_even(hi::DECIMAL(38,6) / 100, 1)::DOUBLE AS slowest_hrs
FROM counts, stats
