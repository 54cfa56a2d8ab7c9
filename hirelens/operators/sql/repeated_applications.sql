-- Applications loaded more than once (equal in all columns but event_id and created_at).
SELECT min(event_id) AS first_event_id, max(event_id) AS last_event_id, candidate_id, job_id, application_time,
       count(*)::BIGINT AS copies
FROM hiring_events
GROUP BY candidate_id, job_id, application_time, shortlist_time, interview_time, offer_generated_time,
         offer_signed_time, offer_hash, offer_payload, verification_status, tamper_detected
HAVING count(*) >= 2
