-- OS version moves of switches that stay on one known platform.
SELECT market, device_old.platform AS platform, device_old.major_os AS old_major_os,
  device_new.major_os AS new_major_os, count(*) AS switches
FROM device_switches
WHERE device_old.platform IS NOT NULL AND device_old.platform = device_new.platform
GROUP BY ALL
