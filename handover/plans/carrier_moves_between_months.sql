-- Carrier left and carrier joined between consecutive months, per device with a
-- non-empty carrier set in both months.
WITH c AS (
  SELECT DISTINCT market, period, ifa, carrier
  FROM (SELECT market, period, ifa, unnest(cellular_carriers) AS carrier FROM telco_profiles)
  WHERE carrier IS NOT NULL AND period IN ('202101', '202102', '202103')
),
d AS (SELECT DISTINCT market, period, ifa FROM c),
pairs AS (
  SELECT d1.market, d1.ifa, d1.period AS p1, d2.period AS p2
  FROM d d1 JOIN d d2 ON d1.market = d2.market AND d1.ifa = d2.ifa
   AND ((d1.period = '202101' AND d2.period = '202102') OR (d1.period = '202102' AND d2.period = '202103'))
),
left_c AS (
  SELECT p.market, p.ifa, p.p1, c.carrier FROM pairs p
  JOIN c ON c.market = p.market AND c.ifa = p.ifa AND c.period = p.p1
  WHERE NOT EXISTS (SELECT 1 FROM c c2 WHERE c2.market = p.market AND c2.ifa = p.ifa AND c2.period = p.p2 AND c2.carrier = c.carrier)
),
joined_c AS (
  SELECT p.market, p.ifa, p.p1, c.carrier FROM pairs p
  JOIN c ON c.market = p.market AND c.ifa = p.ifa AND c.period = p.p2
  WHERE NOT EXISTS (SELECT 1 FROM c c1 WHERE c1.market = p.market AND c1.ifa = p.ifa AND c1.period = p.p1 AND c1.carrier = c.carrier)
)
SELECT l.market, l.p1 AS from_period, l.carrier AS carrier_left, j.carrier AS carrier_joined,
  count(DISTINCT l.ifa) AS devices
FROM left_c l
JOIN joined_c j ON j.market = l.market AND j.ifa = l.ifa AND j.p1 = l.p1
GROUP BY ALL
