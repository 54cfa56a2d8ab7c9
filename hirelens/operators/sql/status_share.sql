-- Count and share of each stored status label.
SELECT verification_status, count(*)::BIGINT AS count,
       round(100 * count(*)::DECIMAL(38,10) / sum(count(*)) OVER (), 1)::DOUBLE AS pct
FROM hiring_events GROUP BY verification_status
