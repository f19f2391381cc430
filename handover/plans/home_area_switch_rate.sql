-- Residents per market and state/province, and those that are old IDs of a switch.
WITH r AS (
  SELECT DISTINCT market, ifa, CASE market WHEN 'MY' THEN home_state WHEN 'TH' THEN home_province END AS admin1
  FROM home_locations
),
s AS (SELECT DISTINCT market, old_ifa FROM device_switches WHERE old_ifa IS NOT NULL)
SELECT r.market, r.admin1, count(*) AS residents, count(s.old_ifa) AS switchers,
  count(s.old_ifa) / count(*) AS rate
FROM r
LEFT JOIN s ON s.market = r.market AND s.old_ifa = r.ifa
WHERE r.admin1 IS NOT NULL
GROUP BY ALL
