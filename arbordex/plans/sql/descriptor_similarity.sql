WITH members AS (
  SELECT descriptor_ui, node, total FROM closure JOIN node_totals USING (node)
  WHERE starts_with(node, 'A11.')
    AND descriptor_ui IN (SELECT descriptor_ui FROM descriptor_totals))
SELECT a.descriptor_ui AS descriptor_a, b.descriptor_ui AS descriptor_b, node AS common_node,
       total AS node_articles,
       ln((SELECT count(DISTINCT pmid) FROM article_nodes) / total) AS similarity
FROM members a JOIN members b USING (node, total) WHERE a.descriptor_ui < b.descriptor_ui
QUALIFY row_number() OVER (
  PARTITION BY descriptor_a, descriptor_b
  ORDER BY total, len(string_split(node, '.')) DESC, node) = 1
