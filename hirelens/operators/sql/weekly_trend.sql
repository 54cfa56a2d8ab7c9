-- Applications, signatures and mean time to hire per %W application week.
SELECT CASE WHEN application_time IS NULL THEN NULL
            ELSE printf('%04d-W%02d', year(application_time),
                        (dayofyear(application_time) + 6 - (isodow(application_time) - 1)) // 7) END AS week,
       count(*)::BIGINT AS applications,
       count(offer_signed_time)::BIGINT AS offers_signed,
       round(avg(epoch_us(offer_signed_time) - epoch_us(application_time))::DECIMAL(38,6) / 3600000000, 1)::DOUBLE AS avg_tth_hours
FROM hiring_events
GROUP BY 1
