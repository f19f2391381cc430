-- Switch rows per market, month and platform pair, with the share of the month.
WITH f AS (
  SELECT market, period, device_old.platform AS old_platform, device_new.platform AS new_platform,
    count(*) AS switches
  FROM device_switches
  GROUP BY ALL
)
SELECT *, switches / sum(switches) OVER (PARTITION BY market, period) AS share
FROM f
