-- Age of the newest application at the extract clock (latest intake receipt).
WITH l AS (SELECT max(application_time) AS latest_event FROM hiring_events),
     c AS (SELECT max(received_at) AS as_of FROM application_intake),
     h AS (SELECT latest_event,
                  coalesce(sign(epoch_us(as_of) - epoch_us(latest_event))
                           * ((abs(epoch_us(as_of) - epoch_us(latest_event)) + 180000000) // 360000000) / 10.0,
                           9999.0) AS hours_since
           FROM l, c)
SELECT latest_event, hours_since::DOUBLE AS hours_since,
       CASE WHEN hours_since < 48 THEN 'FRESH' ELSE 'STALE' END AS status, 48.0::DOUBLE AS threshold_hrs
FROM h
