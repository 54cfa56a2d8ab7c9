-- Applications with a stage strictly earlier than the stage directly before it.
SELECT event_id, candidate_id, application_time, shortlist_time, interview_time, offer_generated_time, offer_signed_time
FROM hiring_events
WHERE coalesce(shortlist_time < application_time, false) OR coalesce(interview_time < shortlist_time, false)
   OR coalesce(offer_generated_time < interview_time, false) OR coalesce(offer_signed_time < offer_generated_time, false)
