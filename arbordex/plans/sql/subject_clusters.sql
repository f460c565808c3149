WITH RECURSIVE edges AS (
  SELECT a, b FROM descriptor_pairs
  WHERE shared >= 3 AND 10 * shared >= total_a + total_b - shared),
reached (origin, vertex) AS (
  SELECT descriptor_ui, descriptor_ui FROM descriptor_totals
  UNION
  SELECT origin, b FROM reached JOIN edges ON a = vertex WHERE b > origin)
SELECT vertex AS descriptor_ui, min(origin) AS cluster_ui,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY vertex
