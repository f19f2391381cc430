-- The ten most adopted new models per market and month, ties at the cut kept.
WITH models AS (
  SELECT market, period, device_new.device_vendor AS new_vendor, device_new.device_name AS new_name,
    count(*) AS adoptions
  FROM device_switches
  WHERE device_new.device_vendor IS NOT NULL AND device_new.device_name IS NOT NULL
  GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY market, period ORDER BY adoptions DESC) AS INTEGER) AS rank
  FROM models
)
SELECT * FROM ranked WHERE rank <= 10
