-- Candidate ids on more than one application.
SELECT candidate_id, count(*)::BIGINT AS cnt FROM hiring_events GROUP BY candidate_id HAVING count(*) > 1
