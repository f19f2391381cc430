-- Raw release-year texts of both sides with their cleaned year and count.
WITH raw AS (
  SELECT device_old.device_year_of_release AS raw_year FROM device_switches WHERE device_old IS NOT NULL
  UNION ALL
  SELECT device_new.device_year_of_release FROM device_switches WHERE device_new IS NOT NULL
)
SELECT raw_year, regexp_replace(raw_year, '[a-z_]', '', 'g') AS year_of_mfg, count(*) AS occurrences
FROM raw
GROUP BY raw_year
