-- Switch rows linked to each distinct non-null carrier of their same-month profiles.
WITH c AS (
  SELECT DISTINCT market, period, ifa, carrier
  FROM (SELECT market, period, ifa, unnest(cellular_carriers) AS carrier FROM telco_profiles)
  WHERE carrier IS NOT NULL
)
SELECT s.market, c.carrier, s.device_new.platform AS new_platform,
  count(DISTINCT s.old_ifa) AS switchers, count(*) AS switches
FROM device_switches s
JOIN c ON c.market = s.market AND c.period = s.period AND c.ifa = s.old_ifa
GROUP BY ALL
