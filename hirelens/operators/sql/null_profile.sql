-- NULL counts of the checked hiring_events columns.
SELECT column_name, null_count::BIGINT AS null_count, CASE WHEN null_count > 0 THEN 'WARNING' ELSE 'OK' END AS status
FROM (
  SELECT 'application_time' AS column_name, count(*) FILTER (WHERE application_time IS NULL) AS null_count FROM hiring_events UNION ALL
  SELECT 'shortlist_time', count(*) FILTER (WHERE shortlist_time IS NULL) FROM hiring_events UNION ALL
  SELECT 'interview_time', count(*) FILTER (WHERE interview_time IS NULL) FROM hiring_events UNION ALL
  SELECT 'offer_generated_time', count(*) FILTER (WHERE offer_generated_time IS NULL) FROM hiring_events UNION ALL
  SELECT 'offer_signed_time', count(*) FILTER (WHERE offer_signed_time IS NULL) FROM hiring_events UNION ALL
  SELECT 'offer_hash', count(*) FILTER (WHERE offer_hash IS NULL) FROM hiring_events UNION ALL
  SELECT 'verification_status', count(*) FILTER (WHERE verification_status IS NULL) FROM hiring_events)
