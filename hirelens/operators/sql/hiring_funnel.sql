-- Six funnel stages, each counted independently over every application.
WITH c AS (
  SELECT count(*) AS applied, count(shortlist_time) AS shortlisted, count(interview_time) AS interviewed,
         count(offer_generated_time) AS offer_generated, count(offer_signed_time) AS offer_signed,
         count(*) FILTER (WHERE verification_status = 'verified') AS offer_verified
  FROM hiring_events)
SELECT stage, stage_order::INTEGER AS stage_order, cnt::BIGINT AS count FROM (
  SELECT 'Applied' AS stage, 1 AS stage_order, applied AS cnt FROM c UNION ALL
  SELECT 'Shortlisted', 2, shortlisted FROM c UNION ALL
  SELECT 'Interviewed', 3, interviewed FROM c UNION ALL
  SELECT 'Offer Generated', 4, offer_generated FROM c UNION ALL
  SELECT 'Offer Signed', 5, offer_signed FROM c UNION ALL
  SELECT 'Offer Verified', 6, offer_verified FROM c)
