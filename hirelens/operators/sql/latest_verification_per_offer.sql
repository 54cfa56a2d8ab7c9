-- Latest outcome per logged offer (NULL-equal key).
SELECT candidate_id, job_id, expected_hash, checks, log_id AS last_log_id, verified_at AS last_verified_at,
       result AS last_result, actual_hash AS last_actual_hash
FROM (
  SELECT *, (count(*) OVER k)::BIGINT AS checks,
         row_number() OVER (PARTITION BY candidate_id, job_id, expected_hash ORDER BY verified_at DESC, log_id DESC) AS rn
  FROM verification_log
  WINDOW k AS (PARTITION BY candidate_id, job_id, expected_hash))
WHERE rn = 1
