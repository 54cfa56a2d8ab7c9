-- Broken schema rules of candidates.
WITH d AS (SELECT candidate_id FROM candidates WHERE candidate_id IS NOT NULL GROUP BY candidate_id HAVING count(*) > 1)
SELECT candidate_id, 'candidate_id not null' AS rule FROM candidates WHERE candidate_id IS NULL
UNION ALL SELECT candidate_id, 'candidate_id unique' FROM candidates WHERE candidate_id IN (SELECT candidate_id FROM d)
UNION ALL SELECT candidate_id, 'name not null' FROM candidates WHERE name IS NULL
UNION ALL SELECT candidate_id, 'email not null' FROM candidates WHERE email IS NULL
UNION ALL SELECT candidate_id, 'job_id not null' FROM candidates WHERE job_id IS NULL
UNION ALL SELECT candidate_id, 'job_title not null' FROM candidates WHERE job_title IS NULL
UNION ALL SELECT candidate_id, 'department not null' FROM candidates WHERE department IS NULL
