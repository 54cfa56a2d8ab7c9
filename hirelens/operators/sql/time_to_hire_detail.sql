-- Applications joined to candidates with stage times, durations, hash and status.
WITH u AS (
  SELECT e.*, c.name, c.job_title, c.department,
         epoch_us(shortlist_time) - epoch_us(application_time) AS a,
         epoch_us(interview_time) - epoch_us(shortlist_time) AS b,
         epoch_us(offer_generated_time) - epoch_us(interview_time) AS c,
         epoch_us(offer_signed_time) - epoch_us(offer_generated_time) AS d,
         epoch_us(offer_signed_time) - epoch_us(application_time) AS t
  FROM hiring_events e JOIN candidates c ON e.candidate_id = c.candidate_id)
SELECT event_id, candidate_id, name, job_title, department, job_id,
       application_time, shortlist_time, interview_time, offer_generated_time, offer_signed_time,
       sign(a) * ((abs(a) + 18000000) // 36000000) / 100.0 AS hours_to_shortlist,
       sign(b) * ((abs(b) + 18000000) // 36000000) / 100.0 AS hours_to_interview,
       sign(c) * ((abs(c) + 18000000) // 36000000) / 100.0 AS hours_to_offer,
       sign(d) * ((abs(d) + 18000000) // 36000000) / 100.0 AS hours_to_sign,
       sign(t) * ((abs(t) + 18000000) // 36000000) / 100.0 AS time_to_hire_hours,
       offer_hash, verification_status, tamper_detected
FROM u
ORDER BY application_time ASC NULLS FIRST, event_id
