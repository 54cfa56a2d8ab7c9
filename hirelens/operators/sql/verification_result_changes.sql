-- Log rows whose upper-cased result differs from the offer's previous non-NULL result.
SELECT log_id, candidate_id, job_id, expected_hash, verified_at, previous_result, result
FROM (
  SELECT log_id, candidate_id, job_id, expected_hash, verified_at, upper(result) AS result,
         lag(upper(result)) OVER (PARTITION BY candidate_id, job_id, expected_hash ORDER BY verified_at, log_id) AS previous_result
  FROM verification_log WHERE result IS NOT NULL)
WHERE previous_result IS NOT NULL AND previous_result <> result
