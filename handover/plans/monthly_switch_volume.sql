-- Per market and month: rows, distinct IDs, null and placeholder old IDs, repeats.
SELECT market, period, count(*) AS rows,
  count(DISTINCT old_ifa) AS distinct_old, count(DISTINCT new_ifa) AS distinct_new,
  count(*) FILTER (WHERE old_ifa IS NULL) AS null_old,
  count(*) FILTER (WHERE old_ifa = '00000000-0000-0000-0000-000000000000') AS zero_old,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM device_switches d
                                    WHERE d.market = s.market AND d.period = s.period)) AS repeated_rows
FROM device_switches s
GROUP BY market, period
