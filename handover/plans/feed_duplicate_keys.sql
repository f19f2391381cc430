-- Keys held by two or more rows of a feed, with rows and distinct full rows.
WITH k AS (
  SELECT 'switches_old' AS feed, market, period, NULL AS segment, old_ifa AS ifa, count(*) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM device_switches d
       WHERE d.market = s.market AND d.period = s.period AND d.old_ifa = s.old_ifa)) AS distinct_rows
  FROM device_switches s WHERE old_ifa IS NOT NULL GROUP BY market, period, old_ifa
  UNION ALL
  SELECT 'switches_new', market, period, NULL, new_ifa, count(*),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM device_switches d
       WHERE d.market = s.market AND d.period = s.period AND d.new_ifa = s.new_ifa))
  FROM device_switches s WHERE new_ifa IS NOT NULL GROUP BY market, period, new_ifa
  UNION ALL
  SELECT 'telco', market, period, NULL, ifa, count(*),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM telco_profiles d
       WHERE d.market = s.market AND d.period = s.period AND d.ifa = s.ifa))
  FROM telco_profiles s WHERE ifa IS NOT NULL GROUP BY market, period, ifa
  UNION ALL
  SELECT 'affluence', market, period, NULL, ifa, count(*),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM affluence_scores d
       WHERE d.market = s.market AND d.period = s.period AND d.ifa = s.ifa))
  FROM affluence_scores s WHERE ifa IS NOT NULL GROUP BY market, period, ifa
  UNION ALL
  SELECT 'lifestage', market, period, segment, ifa, count(*),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM lifestage_members d
       WHERE d.market = s.market AND d.period = s.period AND d.segment = s.segment AND d.ifa = s.ifa))
  FROM lifestage_members s WHERE ifa IS NOT NULL GROUP BY market, period, segment, ifa
  UNION ALL
  SELECT 'home', market, NULL, NULL, ifa, count(*),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM home_locations d
       WHERE d.market = s.market AND d.ifa = s.ifa))
  FROM home_locations s WHERE ifa IS NOT NULL GROUP BY market, ifa
)
SELECT feed, market, period, segment, ifa, rows, distinct_rows FROM k WHERE rows >= 2
