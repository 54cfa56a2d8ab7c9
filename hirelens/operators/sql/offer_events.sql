-- Applications joined to candidates as the flat 15-column export.
SELECT e.candidate_id, e.job_id, e.application_time, e.shortlist_time, e.interview_time, e.offer_generated_time,
       e.offer_signed_time, e.offer_hash, e.offer_payload, e.verification_status, e.tamper_detected,
       c.name, c.email, c.job_title, c.department
FROM hiring_events e JOIN candidates c ON e.candidate_id = c.candidate_id
