-- Each switch row once per distinct non-null carrier of its same-month profiles.
WITH c AS (
  SELECT DISTINCT market, period, ifa, carrier
  FROM (SELECT market, period, ifa, unnest(cellular_carriers) AS carrier FROM telco_profiles)
  WHERE carrier IS NOT NULL
)
SELECT s.market, s.period, c.carrier, s.device_new.device_vendor AS new_vendor, count(*) AS switches
FROM device_switches s
LEFT JOIN c ON c.market = s.market AND c.period = s.period AND c.ifa = s.old_ifa
GROUP BY ALL
