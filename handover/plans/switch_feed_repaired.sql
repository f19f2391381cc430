-- Missing device facts from the commonest value per device name; equal rows once.
WITH devices AS (
  SELECT unnest(device_old) FROM device_switches WHERE device_old.device_name IS NOT NULL
  UNION ALL SELECT unnest(device_new) FROM device_switches WHERE device_new.device_name IS NOT NULL
), counts AS (
  UNPIVOT (SELECT device_name, device_vendor, device_manufacturer, device_model, device_year_of_release, platform,
      major_os, device_category, pricegrade FROM devices)
  ON device_vendor, device_manufacturer, device_model, device_year_of_release, platform, major_os, device_category, pricegrade
  INTO NAME field VALUE v
), best AS (
  SELECT device_name, field, v FROM (SELECT device_name, field, v, count(*) AS n FROM counts GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY device_name, field ORDER BY n DESC, v) = 1
), prices AS (
  SELECT device_name, price FROM (SELECT device_name, price, count(*) AS n FROM devices WHERE price IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY device_name ORDER BY n DESC, price) = 1
), names AS (SELECT DISTINCT device_name FROM devices
), facts AS (
  SELECT d.device_name, any_value(p.price) AS price,
    max(v) FILTER (field = 'device_vendor') AS device_vendor, max(v) FILTER (field = 'device_manufacturer') AS device_manufacturer,
    max(v) FILTER (field = 'device_model') AS device_model, max(v) FILTER (field = 'device_year_of_release') AS device_year_of_release,
    max(v) FILTER (field = 'platform') AS platform, max(v) FILTER (field = 'major_os') AS major_os,
    max(v) FILTER (field = 'device_category') AS device_category, max(v) FILTER (field = 'pricegrade') AS pricegrade
  FROM names d LEFT JOIN best b ON b.device_name = d.device_name LEFT JOIN prices p ON p.device_name = d.device_name
  GROUP BY d.device_name
)
SELECT DISTINCT s.market, s.period,
  translate(trim(s.old_ifa, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS old_ifa,
  translate(trim(s.new_ifa, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS new_ifa,
  coalesce(s.device_old.device_vendor, o.device_vendor) AS old_device_vendor, s.device_old.device_name AS old_device_name,
  coalesce(s.device_old.device_manufacturer, o.device_manufacturer) AS old_device_manufacturer,
  coalesce(s.device_old.device_model, o.device_model) AS old_device_model,
  coalesce(s.device_old.device_year_of_release, o.device_year_of_release) AS old_device_year_of_release,
  coalesce(s.device_old.platform, o.platform) AS old_platform, coalesce(s.device_old.major_os, o.major_os) AS old_major_os,
  coalesce(s.device_old.device_category, o.device_category) AS old_device_category,
  coalesce(s.device_old.price, o.price) AS old_price, coalesce(s.device_old.pricegrade, o.pricegrade) AS old_pricegrade,
  coalesce(s.device_new.device_vendor, n.device_vendor) AS new_device_vendor, s.device_new.device_name AS new_device_name,
  coalesce(s.device_new.device_manufacturer, n.device_manufacturer) AS new_device_manufacturer,
  coalesce(s.device_new.device_model, n.device_model) AS new_device_model,
  coalesce(s.device_new.device_year_of_release, n.device_year_of_release) AS new_device_year_of_release,
  coalesce(s.device_new.platform, n.platform) AS new_platform, coalesce(s.device_new.major_os, n.major_os) AS new_major_os,
  coalesce(s.device_new.device_category, n.device_category) AS new_device_category,
  coalesce(s.device_new.price, n.price) AS new_price, coalesce(s.device_new.pricegrade, n.pricegrade) AS new_pricegrade,
  s.ingested_at
FROM device_switches s
LEFT JOIN facts o ON o.device_name = s.device_old.device_name
LEFT JOIN facts n ON n.device_name = s.device_new.device_name
