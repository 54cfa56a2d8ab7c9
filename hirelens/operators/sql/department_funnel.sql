-- Funnel counts per candidate department.
SELECT c.department, count(*)::BIGINT AS applied, count(e.shortlist_time)::BIGINT AS shortlisted,
       count(e.interview_time)::BIGINT AS interviewed, count(e.offer_generated_time)::BIGINT AS offer_generated,
       count(e.offer_signed_time)::BIGINT AS offer_signed,
       count(*) FILTER (WHERE e.verification_status = 'verified')::BIGINT AS offer_verified
FROM hiring_events e JOIN candidates c ON e.candidate_id = c.candidate_id
GROUP BY c.department
