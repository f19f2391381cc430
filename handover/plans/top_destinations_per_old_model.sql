-- The five most adopted new models per old model and market, ties kept.
WITH pairs AS (
  SELECT market, device_old.device_vendor AS old_vendor, device_old.device_name AS old_name,
    device_new.device_vendor AS new_vendor, device_new.device_name AS new_name, count(*) AS switches
  FROM device_switches
  WHERE device_old.device_vendor IS NOT NULL AND device_old.device_name IS NOT NULL
    AND device_new.device_vendor IS NOT NULL AND device_new.device_name IS NOT NULL
  GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY market, old_vendor, old_name ORDER BY switches DESC) AS INTEGER) AS rank
  FROM pairs
)
SELECT * FROM ranked WHERE rank <= 5
