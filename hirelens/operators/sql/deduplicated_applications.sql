-- hiring_events with repeated loads reduced to the smallest event_id.
SELECT event_id, candidate_id, job_id, application_time, shortlist_time, interview_time, offer_generated_time,
       offer_signed_time, offer_hash, offer_payload, verification_status, tamper_detected, created_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY candidate_id, job_id, application_time, shortlist_time, interview_time, offer_generated_time,
                     offer_signed_time, offer_hash, offer_payload, verification_status, tamper_detected
        ORDER BY event_id) AS rn
      FROM hiring_events)
WHERE rn = 1
