-- Stored candidates plus, per new id, the earliest valid intake row stamped with the extract clock.
WITH v AS (
  SELECT * FROM candidate_intake
  WHERE candidate_id IS NOT NULL AND name IS NOT NULL AND email IS NOT NULL AND job_id IS NOT NULL
    AND job_title IS NOT NULL AND department IS NOT NULL
    AND candidate_id NOT IN (SELECT candidate_id FROM candidates WHERE candidate_id IS NOT NULL)),
f AS (SELECT *, row_number() OVER (PARTITION BY candidate_id ORDER BY intake_seq) AS rn FROM v)
SELECT candidate_id, name, email, job_id, job_title, department, created_at FROM candidates
UNION ALL
SELECT candidate_id, name, email, job_id, job_title, department,
       (SELECT max(received_at) FROM application_intake) AS created_at
FROM f WHERE rn = 1
