-- Applications whose candidate has no candidates row.
SELECT event_id, candidate_id, job_id, application_time, verification_status
FROM hiring_events e
WHERE candidate_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM candidates c WHERE c.candidate_id = e.candidate_id)
