-- Distinct links r1.new_ifa = r2.old_ifa within a market, r1 no later than r2.
SELECT DISTINCT r1.market, r1.old_ifa AS first_old_ifa, r1.new_ifa AS link_ifa,
  r2.new_ifa AS second_new_ifa, r1.period AS first_period, r2.period AS second_period
FROM device_switches r1
JOIN device_switches r2
  ON r1.market = r2.market AND r1.new_ifa = r2.old_ifa AND r1.period <= r2.period
