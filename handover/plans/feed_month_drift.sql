-- Half the summed absolute difference in value shares between successive periods.
WITH long AS (
  SELECT 'telco_profiles' AS feed, market, period, unnest(['gender', 'age_cat', 'connection_type']) AS column_name,
    unnest([gender, age_cat, connection_type]) AS value FROM telco_profiles
  UNION ALL SELECT 'affluence_scores', market, period, 'final_affluence', final_affluence FROM affluence_scores
  UNION ALL SELECT 'lifestage_members', market, period, 'segment', segment FROM lifestage_members
  UNION ALL SELECT 'device_switches', market, period,
    unnest(['old_device_vendor', 'old_platform', 'old_device_category', 'old_pricegrade',
      'new_device_vendor', 'new_platform', 'new_device_category', 'new_pricegrade']),
    unnest([device_old.device_vendor, device_old.platform, device_old.device_category, device_old.pricegrade,
      device_new.device_vendor, device_new.platform, device_new.device_category, device_new.pricegrade])
    FROM device_switches
), sizes AS (SELECT feed, market, column_name, period, count(*) AS rows FROM long GROUP BY ALL
), periods AS (
  SELECT *, lag(period) OVER w AS previous_period, lag(rows) OVER w AS previous_rows
  FROM sizes WINDOW w AS (PARTITION BY feed, market, column_name ORDER BY period)
), counts AS (SELECT feed, market, column_name, period, value, count(*) AS n FROM long GROUP BY ALL
), shares AS (
  SELECT p.*, c.value, c.n / p.rows AS share FROM periods p JOIN counts c USING (feed, market, column_name, period)
  UNION ALL
  SELECT p.*, c.value, -c.n / p.previous_rows FROM periods p
  JOIN counts c ON c.feed = p.feed AND c.market = p.market AND c.column_name = p.column_name AND c.period = p.previous_period
), moved AS (
  SELECT feed, market, column_name, period, previous_period, rows, previous_rows, value, abs(sum(share)) AS d
  FROM shares WHERE previous_period IS NOT NULL GROUP BY ALL
)
SELECT feed, market, column_name, period, previous_period, rows, previous_rows, round(sum(d) / 2, 6) AS distance
FROM moved GROUP BY ALL
