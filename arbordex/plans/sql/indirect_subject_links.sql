WITH associated AS (
  SELECT a, b FROM descriptor_pairs
  WHERE shared >= 2
    AND shared * (SELECT count(DISTINCT pmid) FROM article_descriptors) >= 2 * total_a * total_b),
candidates AS (
  SELECT s.a AS source_ui, t.a AS target_ui, count(*) AS bridges, min(b) AS first_bridge
  FROM associated s JOIN associated t USING (b)
  WHERE s.a <> t.a AND s.a IN (FROM subtree_descriptors)
    AND t.a IN (SELECT descriptor_ui FROM placements WHERE starts_with(path, 'C04.'))
  GROUP BY s.a, t.a)
SELECT source_ui,
       (row_number() OVER (PARTITION BY source_ui ORDER BY bridges DESC, target_ui))::INTEGER
         AS place,
       target_ui, bridges, first_bridge
FROM candidates ANTI JOIN descriptor_pairs ON a = source_ui AND b = target_ui
QUALIFY place <= 10
