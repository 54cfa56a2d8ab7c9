-- Joined applications ranked by time to hire, unsigned last.
WITH u AS (
  SELECT e.*, c.name, c.department, c.job_title,
         sign(t) * ((abs(t) + 18000000) // 36000000) / 100.0 AS time_to_hire_hours
  FROM (SELECT *, epoch_us(offer_signed_time) - epoch_us(application_time) AS t FROM hiring_events) e
  JOIN candidates c ON e.candidate_id = c.candidate_id)
SELECT row_number() OVER (ORDER BY time_to_hire_hours ASC NULLS LAST, event_id)::BIGINT AS position,
       event_id, candidate_id, name, department, job_title, application_time, offer_signed_time,
       time_to_hire_hours, verification_status
FROM u
