-- Share of switch rows whose new ID is the old ID of a later switch of the market.
SELECT s.market, s.period, count(*) AS switches,
  count(*) FILTER (WHERE s.new_ifa IS NOT NULL AND EXISTS (
    SELECT 1 FROM device_switches l
    WHERE l.market = s.market AND l.old_ifa = s.new_ifa AND l.period > s.period)) AS reswitched,
  reswitched / switches AS rate
FROM device_switches s
GROUP BY s.market, s.period
