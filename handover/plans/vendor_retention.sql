-- Rows leaving each non-null old vendor, and those adopting the same vendor again.
SELECT market, period, device_old.device_vendor AS vendor,
  count(*) AS leavers,
  count(*) FILTER (WHERE device_new.device_vendor = device_old.device_vendor) AS stayed,
  count(*) FILTER (WHERE device_new.device_vendor = device_old.device_vendor) / count(*) AS retention
FROM device_switches
WHERE device_old.device_vendor IS NOT NULL
GROUP BY ALL
