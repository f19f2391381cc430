-- Each Malaysian January 2021 switch row with both devices, the leaver's telco
-- profile of that month and one row per carrier element (nulls kept).
WITH w AS (
  SELECT s.old_ifa, s.new_ifa,
    s.device_old.device_vendor AS old_device_vendor, s.device_old.device_name AS old_device_name, s.device_old.device_manufacturer AS old_device_manufacturer, s.device_old.device_model AS old_device_model, s.device_old.platform AS old_platform, s.device_old.major_os AS old_major_os, s.device_old.device_category AS old_device_category, s.device_old.price AS old_price, s.device_old.pricegrade AS old_pricegrade,
    s.device_new.device_vendor AS new_device_vendor, s.device_new.device_name AS new_device_name, s.device_new.device_manufacturer AS new_device_manufacturer, s.device_new.device_model AS new_device_model, s.device_new.platform AS new_platform, s.device_new.major_os AS new_major_os, s.device_new.device_category AS new_device_category, s.device_new.price AS new_price, s.device_new.pricegrade AS new_pricegrade,
    regexp_replace(s.device_old.device_year_of_release, '[a-z_]', '', 'g') AS old_device_year_of_mfg,
  regexp_replace(s.device_new.device_year_of_release, '[a-z_]', '', 'g') AS new_device_year_of_mfg,
    t.gender, t.age_cat, t.connection_type, t.cellular_carriers
  FROM device_switches s
  LEFT JOIN (SELECT * FROM telco_profiles WHERE market = 'MY' AND period = '202101') t ON s.old_ifa = t.ifa
  WHERE s.market = 'MY' AND s.period = '202101'
)
SELECT w.* EXCLUDE (cellular_carriers), u.carrier AS cellular_carriers
FROM w
LEFT JOIN LATERAL unnest(w.cellular_carriers) AS u(carrier) ON true
