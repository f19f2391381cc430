-- Malaysian devices by class in one month and class in the next, all pairs of the
-- two class sets.
WITH c AS (
  SELECT DISTINCT period, ifa, final_affluence AS cls FROM affluence_scores
  WHERE market = 'MY' AND final_affluence IS NOT NULL AND period IN ('202101', '202102', '202103')
)
SELECT a.period AS from_period, a.cls AS from_class, b.cls AS to_class, count(DISTINCT a.ifa) AS devices
FROM c a
JOIN c b ON a.ifa = b.ifa
  AND ((a.period = '202101' AND b.period = '202102') OR (a.period = '202102' AND b.period = '202103'))
GROUP BY ALL
