-- Stage durations in hours, 2 dp, halves away from zero.
WITH u AS (
  SELECT event_id, candidate_id,
         epoch_us(shortlist_time) - epoch_us(application_time) AS a,
         epoch_us(interview_time) - epoch_us(shortlist_time) AS b,
         epoch_us(offer_generated_time) - epoch_us(interview_time) AS c,
         epoch_us(offer_signed_time) - epoch_us(offer_generated_time) AS d,
         epoch_us(offer_signed_time) - epoch_us(application_time) AS t
  FROM hiring_events)
SELECT event_id, candidate_id,
       sign(a) * ((abs(a) + 18000000) // 36000000) / 100.0 AS hours_to_shortlist,
       sign(b) * ((abs(b) + 18000000) // 36000000) / 100.0 AS hours_to_interview,
       sign(c) * ((abs(c) + 18000000) // 36000000) / 100.0 AS hours_to_offer,
       sign(d) * ((abs(d) + 18000000) // 36000000) / 100.0 AS hours_to_sign,
       sign(t) * ((abs(t) + 18000000) // 36000000) / 100.0 AS time_to_hire_hours
FROM u
