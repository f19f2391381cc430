-- IDs on at least 100 switch rows per side, with their share and sorted markets.
WITH sides AS (
  SELECT 'old' AS side, old_ifa AS ifa, market FROM device_switches WHERE old_ifa IS NOT NULL
  UNION ALL
  SELECT 'new', new_ifa, market FROM device_switches WHERE new_ifa IS NOT NULL
)
SELECT side, ifa, count(*) AS rows, count(*) / (SELECT count(*) FROM device_switches) AS share,
  list_sort(list_distinct(list(market))) AS markets
FROM sides
GROUP BY side, ifa
HAVING count(*) >= 100
