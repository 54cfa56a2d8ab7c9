-- Verification activity per calendar day.
SELECT verified_at::DATE AS day, count(*)::BIGINT AS checks,
       count(*) FILTER (WHERE upper(result) = 'PASS')::BIGINT AS passed,
       count(*) FILTER (WHERE upper(result) = 'FAIL')::BIGINT AS failed,
       (count(*) - count(*) FILTER (WHERE upper(result) = 'PASS') - count(*) FILTER (WHERE upper(result) = 'FAIL'))::BIGINT AS other,
       count(*) FILTER (WHERE actual_hash IS NULL)::BIGINT AS unreadable,
       round(100 * (count(*) FILTER (WHERE upper(result) = 'FAIL'))::DECIMAL(38,10) / count(*), 2)::DOUBLE AS fail_pct
FROM verification_log GROUP BY 1
