-- Signed applications whose status contradicts the latest non-NULL logged result of their offer.
WITH latest AS (
  SELECT candidate_id, job_id, expected_hash, upper(result) AS last_result, verified_at AS last_verified_at,
         log_id AS last_log_id
  FROM (SELECT *, row_number() OVER (PARTITION BY candidate_id, job_id, expected_hash
                                     ORDER BY verified_at DESC, log_id DESC) AS rn
        FROM verification_log WHERE result IS NOT NULL)
  WHERE rn = 1)
SELECT e.event_id, e.candidate_id, e.verification_status, l.last_result, l.last_verified_at, l.last_log_id
FROM hiring_events e
JOIN latest l ON e.candidate_id = l.candidate_id AND e.job_id = l.job_id AND e.offer_hash = l.expected_hash
WHERE e.offer_signed_time IS NOT NULL
  AND ((l.last_result = 'PASS' AND e.verification_status IS DISTINCT FROM 'verified')
    OR (l.last_result = 'FAIL' AND e.verification_status IS DISTINCT FROM 'tampered'))
