-- Signed applications that carry a stored hash.
SELECT event_id, candidate_id, job_id, offer_signed_time, offer_hash, offer_payload
FROM hiring_events WHERE offer_signed_time IS NOT NULL AND offer_hash IS NOT NULL
