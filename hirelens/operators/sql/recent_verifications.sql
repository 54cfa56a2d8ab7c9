-- The 50 newest verification log rows.
SELECT row_number() OVER (ORDER BY verified_at DESC, log_id DESC)::BIGINT AS position, *
FROM verification_log
ORDER BY verified_at DESC, log_id DESC
LIMIT 50
