-- Owners gained from and lost to other (or unknown) vendors, per vendor on either side.
WITH v AS (
  SELECT market, period, device_old.device_vendor AS vendor FROM device_switches
  UNION
  SELECT market, period, device_new.device_vendor FROM device_switches
),
g AS (
  SELECT v.market, v.period, v.vendor,
    (SELECT count(*) FROM device_switches s WHERE s.market = v.market AND s.period = v.period
       AND s.device_new.device_vendor = v.vendor
       AND s.device_old.device_vendor IS DISTINCT FROM v.vendor) AS gained,
    (SELECT count(*) FROM device_switches s WHERE s.market = v.market AND s.period = v.period
       AND s.device_old.device_vendor = v.vendor
       AND s.device_new.device_vendor IS DISTINCT FROM v.vendor) AS lost
  FROM v
  WHERE v.vendor IS NOT NULL
)
SELECT *, gained - lost AS net FROM g
