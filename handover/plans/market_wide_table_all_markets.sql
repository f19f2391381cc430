-- One row per switch row, per matching telco, affluence and life-stage row of the
-- same month (month = position of the period in that feed's own list), per home row
-- of the old ID, and per carrier element; a missing match or an empty list keeps the
-- row with nulls.
WITH wide AS (
  SELECT 'MY' AS market, s.old_ifa, s.new_ifa,
    s.device_old.device_vendor AS old_device_vendor, s.device_old.device_name AS old_device_name, s.device_old.device_manufacturer AS old_device_manufacturer, s.device_old.device_model AS old_device_model, s.device_old.platform AS old_platform, s.device_old.major_os AS old_major_os, s.device_old.device_category AS old_device_category, s.device_old.price AS old_price, s.device_old.pricegrade AS old_pricegrade,
    s.month,
    s.device_new.device_vendor AS new_device_vendor, s.device_new.device_name AS new_device_name, s.device_new.device_manufacturer AS new_device_manufacturer, s.device_new.device_model AS new_device_model, s.device_new.platform AS new_platform, s.device_new.major_os AS new_major_os, s.device_new.device_category AS new_device_category, s.device_new.price AS new_price, s.device_new.pricegrade AS new_pricegrade,
    regexp_replace(s.device_old.device_year_of_release, '[a-z_]', '', 'g') AS old_device_year_of_mfg,
    regexp_replace(s.device_new.device_year_of_release, '[a-z_]', '', 'g') AS new_device_year_of_mfg,
    t.gender, t.age_cat, t.connection_type, a.final_affluence AS affluence, l.segment AS life_stage,
    h.home_geohash6, h.home_state AS admin1, h.home_district AS admin2, h.home_parlimen AS admin3, t.cellular_carriers
  FROM (SELECT *, CASE period WHEN '202101' THEN 1 WHEN '202102' THEN 2 WHEN '202103' THEN 3 END AS month FROM device_switches
        WHERE market = 'MY' AND period IN ('202101', '202102', '202103')) s
  LEFT JOIN (SELECT ifa, CASE period WHEN '202101' THEN 1 WHEN '202102' THEN 2 WHEN '202103' THEN 3 END AS month, gender, age_cat, cellular_carriers, connection_type
             FROM telco_profiles WHERE market = 'MY' AND period IN ('202101', '202102', '202103')) t
    ON s.old_ifa = t.ifa AND s.month = t.month
  LEFT JOIN (SELECT ifa, CASE period WHEN '202101' THEN 1 WHEN '202102' THEN 2 WHEN '202103' THEN 3 END AS month, final_affluence FROM affluence_scores
             WHERE market = 'MY' AND period IN ('202101', '202102', '202103')) a
    ON s.old_ifa = a.ifa AND s.month = a.month
  LEFT JOIN (SELECT ifa, CASE period WHEN '202101' THEN 1 WHEN '202102' THEN 2 WHEN '202103' THEN 3 END AS month, segment FROM lifestage_members
             WHERE market = 'MY' AND period IN ('202101', '202102', '202103')) l
    ON s.old_ifa = l.ifa AND s.month = l.month
  LEFT JOIN (SELECT ifa, substring(home_geohash, 1, 6) AS home_geohash6, home_state, home_district, home_parlimen
             FROM home_locations WHERE market = 'MY') h
    ON s.old_ifa = h.ifa
  UNION ALL
  SELECT 'TH' AS market, s.old_ifa, s.new_ifa,
    s.device_old.device_vendor AS old_device_vendor, s.device_old.device_name AS old_device_name, s.device_old.device_manufacturer AS old_device_manufacturer, s.device_old.device_model AS old_device_model, s.device_old.platform AS old_platform, s.device_old.major_os AS old_major_os, s.device_old.device_category AS old_device_category, s.device_old.price AS old_price, s.device_old.pricegrade AS old_pricegrade,
    s.month,
    s.device_new.device_vendor AS new_device_vendor, s.device_new.device_name AS new_device_name, s.device_new.device_manufacturer AS new_device_manufacturer, s.device_new.device_model AS new_device_model, s.device_new.platform AS new_platform, s.device_new.major_os AS new_major_os, s.device_new.device_category AS new_device_category, s.device_new.price AS new_price, s.device_new.pricegrade AS new_pricegrade,
    regexp_replace(s.device_old.device_year_of_release, '[a-z_]', '', 'g') AS old_device_year_of_mfg,
    regexp_replace(s.device_new.device_year_of_release, '[a-z_]', '', 'g') AS new_device_year_of_mfg,
    t.gender, t.age_cat, t.connection_type, CAST(NULL AS VARCHAR) AS affluence, l.segment AS life_stage,
    h.home_geohash6, h.home_province AS admin1, h.home_district AS admin2, h.home_sub_district AS admin3, t.cellular_carriers
  FROM (SELECT *, CASE period WHEN '202101' THEN 1 WHEN '202102' THEN 2 WHEN '202103' THEN 3 END AS month FROM device_switches
        WHERE market = 'TH' AND period IN ('202101', '202102', '202103')) s
  LEFT JOIN (SELECT ifa, CASE period WHEN '202101' THEN 1 WHEN '202102' THEN 2 WHEN '202103' THEN 3 END AS month, gender, age_cat, cellular_carriers, connection_type
             FROM telco_profiles WHERE market = 'TH' AND period IN ('202101', '202102', '202103')) t
    ON s.old_ifa = t.ifa AND s.month = t.month
  LEFT JOIN (SELECT ifa, CASE period WHEN '202011' THEN 1 WHEN '202012' THEN 2 WHEN '202101' THEN 3 END AS month, segment FROM lifestage_members
             WHERE market = 'TH' AND period IN ('202011', '202012', '202101')) l
    ON s.old_ifa = l.ifa AND s.month = l.month
  LEFT JOIN (SELECT ifa, substring(home_geohash, 1, 6) AS home_geohash6, home_province, home_district, home_sub_district
             FROM home_locations WHERE market = 'TH') h
    ON s.old_ifa = h.ifa
)
SELECT w.market, w.old_ifa, w.new_ifa, w.old_device_vendor, w.old_device_name, w.old_device_manufacturer, w.old_device_model, w.old_platform, w.old_major_os, w.old_device_category, w.old_price, w.old_pricegrade, w.month, w.new_device_vendor, w.new_device_name, w.new_device_manufacturer, w.new_device_model, w.new_platform, w.new_major_os, w.new_device_category, w.new_price, w.new_pricegrade, w.old_device_year_of_mfg, w.new_device_year_of_mfg, w.gender, w.age_cat, w.connection_type, w.affluence, w.life_stage, w.home_geohash6, w.admin1, w.admin2, w.admin3, u.carrier AS cellular_carriers
FROM wide w
LEFT JOIN LATERAL unnest(w.cellular_carriers) AS u(carrier) ON true
