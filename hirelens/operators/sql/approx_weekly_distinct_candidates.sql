-- Weekly applications and exact distinct candidates (the estimate must lie within 5 % or 2 of it).
SELECT CASE WHEN application_time IS NULL THEN NULL
            ELSE printf('%04d-W%02d', year(application_time),
                        (dayofyear(application_time) + 6 - (isodow(application_time) - 1)) // 7) END AS week,
       count(*)::BIGINT AS applications, count(DISTINCT candidate_id)::BIGINT AS distinct_candidates
FROM hiring_events GROUP BY 1
