-- Switch rows per market, month, old vendor and new vendor, with the share of the
-- old vendor's rows in that market and month.
WITH f AS (
  SELECT market, period, device_old.device_vendor AS old_vendor, device_new.device_vendor AS new_vendor,
    count(*) AS switches
  FROM device_switches
  GROUP BY ALL
)
SELECT *, switches / sum(switches) OVER (PARTITION BY market, period, old_vendor) AS share_of_old
FROM f
