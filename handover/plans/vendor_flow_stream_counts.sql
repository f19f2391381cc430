-- Switch rows per market, period and vendor pair over the whole feed.
SELECT market, period, device_old.device_vendor AS old_vendor, device_new.device_vendor AS new_vendor,
  count(*) AS switches
FROM device_switches
GROUP BY ALL
