-- Funnel counts per application week.
SELECT CASE WHEN application_time IS NULL THEN NULL
            ELSE printf('%04d-W%02d', year(application_time),
                        (dayofyear(application_time) + 6 - (isodow(application_time) - 1)) // 7) END AS week,
       count(*)::BIGINT AS applied, count(shortlist_time)::BIGINT AS shortlisted,
       count(interview_time)::BIGINT AS interviewed, count(offer_generated_time)::BIGINT AS offer_generated,
       count(offer_signed_time)::BIGINT AS offer_signed,
       count(*) FILTER (WHERE verification_status = 'verified')::BIGINT AS offer_verified
FROM hiring_events
GROUP BY 1
