WITH RECURSIVE edges AS (
  SELECT a, b, shared / sum(shared) OVER (PARTITION BY a) AS share
  FROM descriptor_pairs WHERE shared >= 2),
vertices AS (
  SELECT a AS vertex, count(*) AS neighbours, count(*) OVER () AS v FROM edges GROUP BY a),
scores (step, vertex, v, score) AS (
  SELECT 0, vertex, v, 1 / v FROM vertices
  UNION ALL
  SELECT step + 1, b, v, 0.15 / v + 0.85 * sum(score * share)
  FROM scores JOIN edges ON a = vertex WHERE step < 20 GROUP BY step, b, v)
SELECT vertex AS descriptor_ui, neighbours, score
FROM scores JOIN vertices USING (vertex) WHERE step = 20
