-- Weekly trend per candidate department.
SELECT c.department,
       CASE WHEN e.application_time IS NULL THEN NULL
            ELSE printf('%04d-W%02d', year(e.application_time),
                        (dayofyear(e.application_time) + 6 - (isodow(e.application_time) - 1)) // 7) END AS week,
       count(*)::BIGINT AS applications, count(e.offer_signed_time)::BIGINT AS offers_signed,
       round(avg(epoch_us(e.offer_signed_time) - epoch_us(e.application_time))::DECIMAL(38,6) / 3600000000, 1)::DOUBLE AS avg_tth_hours
FROM hiring_events e JOIN candidates c ON e.candidate_id = c.candidate_id
GROUP BY 1, 2
