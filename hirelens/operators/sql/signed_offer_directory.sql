-- Sealed signed offers with a display label, by name.
SELECT e.event_id, e.candidate_id, c.name, c.name || ' (' || substr(e.candidate_id, 1, 8) || '…)' AS label,
       e.offer_hash, e.offer_payload, e.verification_status
FROM hiring_events e JOIN candidates c ON e.candidate_id = c.candidate_id
WHERE e.offer_signed_time IS NOT NULL AND e.offer_hash IS NOT NULL
ORDER BY c.name, e.event_id
