-- Intake rows a load must refuse, with the first rule each breaks.
WITH r AS (
  SELECT *, CASE WHEN candidate_id IS NULL THEN 'missing candidate_id'
                 WHEN job_id IS NULL THEN 'missing job_id'
                 WHEN verification_status IS NOT NULL
                      AND verification_status NOT IN ('pending', 'verified', 'tampered', 'not_signed') THEN 'bad status'
                 WHEN (application_time IS NOT NULL AND (CASE WHEN regexp_full_match(application_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(application_time, 'T', ' ') AS TIMESTAMP) END) IS NULL) OR (shortlist_time IS NOT NULL AND (CASE WHEN regexp_full_match(shortlist_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(shortlist_time, 'T', ' ') AS TIMESTAMP) END) IS NULL) OR (interview_time IS NOT NULL AND (CASE WHEN regexp_full_match(interview_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(interview_time, 'T', ' ') AS TIMESTAMP) END) IS NULL) OR (offer_generated_time IS NOT NULL AND (CASE WHEN regexp_full_match(offer_generated_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(offer_generated_time, 'T', ' ') AS TIMESTAMP) END) IS NULL) OR (offer_signed_time IS NOT NULL AND (CASE WHEN regexp_full_match(offer_signed_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(offer_signed_time, 'T', ' ') AS TIMESTAMP) END) IS NULL) THEN 'bad time'
                 WHEN event_id IN (SELECT event_id FROM hiring_events WHERE event_id IS NOT NULL) THEN 'event_id exists'
            END AS reason
  FROM application_intake),
f AS (SELECT event_id, min(intake_seq) AS first_seq FROM r WHERE reason IS NULL AND event_id IS NOT NULL GROUP BY event_id)
SELECT r.intake_seq, r.event_id, r.candidate_id,
       coalesce(r.reason, CASE WHEN f.first_seq IS NOT NULL AND r.intake_seq <> f.first_seq THEN 'event_id repeated' END) AS reason
FROM r LEFT JOIN f ON r.event_id = f.event_id
WHERE coalesce(r.reason, CASE WHEN f.first_seq IS NOT NULL AND r.intake_seq <> f.first_seq THEN 'event_id repeated' END) IS NOT NULL
