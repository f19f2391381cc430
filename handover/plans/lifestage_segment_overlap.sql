-- Devices held by two segments in one market and period, per pair a < b.
WITH m AS (SELECT DISTINCT market, period, segment, ifa FROM lifestage_members)
SELECT a.market, a.period, a.segment AS segment_a, b.segment AS segment_b, count(*) AS shared
FROM m a
JOIN m b ON a.market = b.market AND a.period = b.period AND a.ifa = b.ifa AND a.segment < b.segment
GROUP BY ALL
