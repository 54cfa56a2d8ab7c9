-- Application history per candidate id.
SELECT candidate_id, count(*)::BIGINT AS applications, count(DISTINCT job_id)::BIGINT AS distinct_jobs,
       min(application_time) AS first_application, max(application_time) AS last_application,
       count(offer_signed_time)::BIGINT AS signed,
       count(*) FILTER (WHERE tamper_detected = 1)::BIGINT AS tampered
FROM hiring_events GROUP BY candidate_id
