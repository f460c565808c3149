WITH by_descriptor AS (
  SELECT *, 1 / count(*) OVER (PARTITION BY pmid) AS part FROM article_descriptors),
by_position AS (
  SELECT descriptor_ui, path, part / count(*) OVER (PARTITION BY pmid, descriptor_ui) AS weight
  FROM by_descriptor JOIN placements USING (descriptor_ui))
SELECT node AS tree_number, sum(if(node = path, weight, 0)) AS own_weight,
       sum(weight) AS total_weight
FROM by_position JOIN placement_nodes USING (descriptor_ui, path) GROUP BY node
