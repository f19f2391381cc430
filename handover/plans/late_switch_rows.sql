-- Rows landing 7 or more days after their month ended, and the longest delay.
WITH s AS (
  SELECT market, period, ingested_at,
    make_timestamp(CAST(substring(period, 1, 4) AS INTEGER), CAST(substring(period, 5, 2) AS INTEGER), 1, 0, 0, 0)
      + INTERVAL 1 MONTH AS month_end
  FROM device_switches
)
SELECT market, period, count(*) AS rows,
  count(*) FILTER (WHERE ingested_at >= month_end + INTERVAL 7 DAY) AS late,
  count(*) FILTER (WHERE ingested_at >= month_end + INTERVAL 7 DAY) / count(*) AS late_share,
  CAST(max(floor((epoch_us(ingested_at) - epoch_us(month_end)) / 86400000000)) AS INTEGER) AS max_delay_days
FROM s
GROUP BY market, period
