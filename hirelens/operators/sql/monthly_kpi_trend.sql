-- KPIs per calendar month of application, unrounded.
SELECT strftime(application_time, '%Y-%m') AS month,
       count(*)::BIGINT AS applications, count(offer_signed_time)::BIGINT AS signed,
       count(*) FILTER (WHERE verification_status = 'verified')::BIGINT AS verified,
       count(*) FILTER (WHERE tamper_detected = 1)::BIGINT AS tampered,
       100.0 * count(offer_signed_time) / count(*) AS signed_pct,
       100.0 * count(*) FILTER (WHERE verification_status = 'verified') / count(*) AS verified_pct,
       avg(epoch_us(offer_signed_time) - epoch_us(application_time)) / 3600000000.0 AS avg_tth_hours
FROM hiring_events
GROUP BY 1
