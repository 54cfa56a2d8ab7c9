-- Signed and tamper-flagged offers per candidate department.
SELECT c.department, count(e.offer_signed_time)::BIGINT AS signed,
       count(*) FILTER (WHERE e.tamper_detected = 1)::BIGINT AS tampered,
       100.0 * count(*) FILTER (WHERE e.tamper_detected = 1) / nullif(count(e.offer_signed_time), 0) AS tamper_pct
FROM hiring_events e JOIN candidates c ON e.candidate_id = c.candidate_id
GROUP BY c.department
