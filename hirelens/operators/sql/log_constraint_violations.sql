-- Broken schema rules of verification_log.
WITH d AS (SELECT log_id FROM verification_log WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1)
SELECT log_id, 'log_id not null' AS rule, NULL::VARCHAR AS value FROM verification_log WHERE log_id IS NULL
UNION ALL SELECT log_id, 'log_id unique', log_id::VARCHAR FROM verification_log WHERE log_id IN (SELECT log_id FROM d)
UNION ALL SELECT log_id, 'candidate_id not null', NULL FROM verification_log WHERE candidate_id IS NULL
UNION ALL SELECT log_id, 'job_id not null', NULL FROM verification_log WHERE job_id IS NULL
UNION ALL SELECT log_id, 'result allowed', result FROM verification_log WHERE result IS NOT NULL AND result NOT IN ('PASS', 'FAIL')
