WITH node_sets AS (SELECT pmid, list(node) AS nodes FROM article_nodes GROUP BY pmid),
compared AS (
  SELECT l.pmid, l.ref_pmid, list_intersect(a.nodes, b.nodes) AS shared,
         len(list_distinct(a.nodes || b.nodes))::INTEGER AS all_nodes
  FROM article_links l JOIN node_sets a ON a.pmid = l.pmid JOIN node_sets b ON b.pmid = l.ref_pmid)
SELECT pmid, ref_pmid, len(shared)::INTEGER AS shared_nodes, all_nodes,
       len(shared) / all_nodes AS similarity,
       list_min(list_transform(
         shared, lambda n: {height: -len(string_split(n, '.')), node: n})).node AS deepest_node
FROM compared
