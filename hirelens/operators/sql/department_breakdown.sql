-- Joined applications per candidate department with mean time to hire.
SELECT c.department, count(*)::BIGINT AS total, count(e.offer_signed_time)::BIGINT AS signed,
       round(avg(epoch_us(e.offer_signed_time) - epoch_us(e.application_time))::DECIMAL(38,6) / 3600000000, 1)::DOUBLE AS avg_tth_hours
FROM hiring_events e JOIN candidates c ON e.candidate_id = c.candidate_id
GROUP BY c.department
