-- Moves between device categories per market over all months.
SELECT market, device_old.device_category AS old_category, device_new.device_category AS new_category,
  count(*) AS switches, count(DISTINCT old_ifa) AS distinct_old_ids
FROM device_switches
GROUP BY ALL
