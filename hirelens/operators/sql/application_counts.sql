-- Headline counts over every application, shares of all rows to 1 dp, halves to even.
SELECT count(*)::BIGINT AS total,
       count(offer_signed_time)::BIGINT AS signed,
       count(*) FILTER (WHERE verification_status = 'verified')::BIGINT AS verified,
       count(*) FILTER (WHERE tamper_detected = 1)::BIGINT AS tampered,
       (count(*) - count(offer_signed_time))::BIGINT AS unsigned,
       round_even(100 * count(offer_signed_time)::DECIMAL(38,10) / nullif(count(*), 0), 1)::DOUBLE AS signed_pct,
       round_even(100 * (count(*) FILTER (WHERE verification_status = 'verified'))::DECIMAL(38,10) / nullif(count(*), 0), 1)::DOUBLE AS verified_pct
FROM hiring_events
