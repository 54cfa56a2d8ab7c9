-- Broken schema rules of hiring_events.
WITH d AS (SELECT event_id FROM hiring_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)
SELECT event_id, 'event_id not null' AS rule, NULL::VARCHAR AS value FROM hiring_events WHERE event_id IS NULL
UNION ALL SELECT event_id, 'event_id unique', event_id::VARCHAR FROM hiring_events WHERE event_id IN (SELECT event_id FROM d)
UNION ALL SELECT event_id, 'candidate_id not null', NULL FROM hiring_events WHERE candidate_id IS NULL
UNION ALL SELECT event_id, 'job_id not null', NULL FROM hiring_events WHERE job_id IS NULL
UNION ALL SELECT event_id, 'verification_status allowed', verification_status FROM hiring_events
  WHERE verification_status IS NOT NULL AND verification_status NOT IN ('pending', 'verified', 'tampered', 'not_signed')
