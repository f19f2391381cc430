-- Mean prices left and paid per market and vendor pair, both prices known.
SELECT market, device_old.device_vendor AS old_vendor, device_new.device_vendor AS new_vendor,
  count(*) AS switches, avg(device_old.price) AS avg_old_price, avg(device_new.price) AS avg_new_price,
  avg(device_new.price) - avg(device_old.price) AS avg_change
FROM device_switches
WHERE device_old.price IS NOT NULL AND device_new.price IS NOT NULL
GROUP BY ALL
