-- Distinct non-null members per household and those that are old IDs of any switch.
WITH m AS (
  SELECT DISTINCT household_id, market, ifa
  FROM (SELECT household_id, market, unnest(household_members) AS ifa FROM households)
  WHERE ifa IS NOT NULL
),
s AS (SELECT DISTINCT old_ifa FROM device_switches WHERE old_ifa IS NOT NULL)
SELECT m.household_id, m.market, count(*) AS members, count(s.old_ifa) AS switched,
  count(s.old_ifa) / count(*) AS share
FROM m
LEFT JOIN s ON s.old_ifa = m.ifa
GROUP BY ALL
