-- Application intake with strictly parsed stage times and a count of texts that do not parse.
SELECT intake_seq, event_id, candidate_id, job_id,
       CASE WHEN regexp_full_match(application_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(application_time, 'T', ' ') AS TIMESTAMP) END AS application_time,
       CASE WHEN regexp_full_match(shortlist_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(shortlist_time, 'T', ' ') AS TIMESTAMP) END AS shortlist_time,
       CASE WHEN regexp_full_match(interview_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(interview_time, 'T', ' ') AS TIMESTAMP) END AS interview_time,
       CASE WHEN regexp_full_match(offer_generated_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(offer_generated_time, 'T', ' ') AS TIMESTAMP) END AS offer_generated_time,
       CASE WHEN regexp_full_match(offer_signed_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(offer_signed_time, 'T', ' ') AS TIMESTAMP) END AS offer_signed_time,
       offer_hash, offer_payload, verification_status, tamper_detected, received_at,
       ((application_time IS NOT NULL AND (CASE WHEN regexp_full_match(application_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(application_time, 'T', ' ') AS TIMESTAMP) END) IS NULL)::INTEGER + (shortlist_time IS NOT NULL AND (CASE WHEN regexp_full_match(shortlist_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(shortlist_time, 'T', ' ') AS TIMESTAMP) END) IS NULL)::INTEGER + (interview_time IS NOT NULL AND (CASE WHEN regexp_full_match(interview_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(interview_time, 'T', ' ') AS TIMESTAMP) END) IS NULL)::INTEGER + (offer_generated_time IS NOT NULL AND (CASE WHEN regexp_full_match(offer_generated_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(offer_generated_time, 'T', ' ') AS TIMESTAMP) END) IS NULL)::INTEGER + (offer_signed_time IS NOT NULL AND (CASE WHEN regexp_full_match(offer_signed_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(offer_signed_time, 'T', ' ') AS TIMESTAMP) END) IS NULL)::INTEGER)::INTEGER AS bad_times
FROM application_intake
