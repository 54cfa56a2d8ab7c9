-- Signed applications of known candidates with time to hire.
WITH u AS (
  SELECT e.*, c.department AS dept, c.name AS cname, c.job_title AS title,
         epoch_us(offer_signed_time) - epoch_us(application_time) AS t
  FROM hiring_events e JOIN candidates c ON e.candidate_id = c.candidate_id
  WHERE e.offer_signed_time IS NOT NULL)
SELECT event_id, candidate_id, application_time, offer_signed_time,
       sign(t) * ((abs(t) + 18000000) // 36000000) / 100.0 AS time_to_hire_hours,
       dept AS department, cname AS name, title AS job_title, verification_status
FROM u
