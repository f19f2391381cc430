-- One row per distinct switch row; each feed folded to one value or sorted list per ID.
WITH telco AS (
  SELECT market, period, ifa, gender, age_cat, connection_type FROM telco_profiles
  QUALIFY row_number() OVER (PARTITION BY market, period, ifa
    ORDER BY updated_at DESC NULLS LAST, gender NULLS LAST, age_cat NULLS LAST,
      connection_type NULLS LAST, active_days NULLS LAST) = 1
), carriers AS (
  SELECT market, period, ifa, list_sort(list(DISTINCT c)) AS cellular_carriers
  FROM (SELECT market, period, ifa, unnest(cellular_carriers) AS c FROM telco_profiles)
  WHERE c IS NOT NULL GROUP BY ALL
), affluence AS (
  SELECT market, period, ifa, final_affluence FROM affluence_scores WHERE market = 'MY'
  QUALIFY row_number() OVER (PARTITION BY market, period, ifa
    ORDER BY affluence_score DESC NULLS LAST, final_affluence NULLS LAST) = 1
), stages AS (
  SELECT market, ifa, list_sort(list(DISTINCT segment)) AS life_stages,
    CASE WHEN market = 'MY' THEN list_position(['202101', '202102', '202103'], period)
         WHEN market = 'TH' THEN list_position(['202011', '202012', '202101'], period) END AS month
  FROM lifestage_members GROUP BY ALL
), home AS (
  SELECT market, ifa, substr(home_geohash, 1, 6) AS home_geohash6,
    CASE market WHEN 'MY' THEN home_state WHEN 'TH' THEN home_province END AS admin1,
    CASE market WHEN 'MY' THEN home_district WHEN 'TH' THEN home_district END AS admin2,
    CASE market WHEN 'MY' THEN home_parlimen WHEN 'TH' THEN home_sub_district END AS admin3
  FROM home_locations
  QUALIFY row_number() OVER (PARTITION BY market, ifa
    ORDER BY home_total_days DESC NULLS LAST, home_total_hour DESC NULLS LAST, home_geohash NULLS LAST,
      admin1 NULLS LAST, admin2 NULLS LAST, admin3 NULLS LAST) = 1
), switches AS (
  SELECT DISTINCT *, list_position(['202101', '202102', '202103'], period)::INTEGER AS month FROM device_switches
)
SELECT s.market, s.month, s.old_ifa, s.new_ifa,
  s.device_old.device_vendor AS old_device_vendor, s.device_old.device_name AS old_device_name,
  s.device_old.device_manufacturer AS old_device_manufacturer, s.device_old.device_model AS old_device_model,
  s.device_old.platform AS old_platform, s.device_old.major_os AS old_major_os,
  s.device_old.device_category AS old_device_category, s.device_old.price AS old_price,
  s.device_old.pricegrade AS old_pricegrade,
  s.device_new.device_vendor AS new_device_vendor, s.device_new.device_name AS new_device_name,
  s.device_new.device_manufacturer AS new_device_manufacturer, s.device_new.device_model AS new_device_model,
  s.device_new.platform AS new_platform, s.device_new.major_os AS new_major_os,
  s.device_new.device_category AS new_device_category, s.device_new.price AS new_price,
  s.device_new.pricegrade AS new_pricegrade,
  regexp_replace(s.device_old.device_year_of_release, '[a-z_]', '', 'g') AS old_device_year_of_mfg,
  regexp_replace(s.device_new.device_year_of_release, '[a-z_]', '', 'g') AS new_device_year_of_mfg,
  t.gender, t.age_cat, t.connection_type, coalesce(c.cellular_carriers, []) AS cellular_carriers,
  a.final_affluence AS affluence, coalesce(l.life_stages, []) AS life_stages,
  h.home_geohash6, h.admin1, h.admin2, h.admin3
FROM switches s
LEFT JOIN telco t ON t.market = s.market AND t.period = s.period AND t.ifa = s.old_ifa
LEFT JOIN carriers c ON c.market = s.market AND c.period = s.period AND c.ifa = s.old_ifa
LEFT JOIN affluence a ON a.market = s.market AND a.period = s.period AND a.ifa = s.old_ifa
LEFT JOIN stages l ON l.market = s.market AND l.month = s.month AND l.ifa = s.old_ifa
LEFT JOIN home h ON h.market = s.market AND h.ifa = s.old_ifa
