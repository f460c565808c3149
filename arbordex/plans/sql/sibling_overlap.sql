WITH children AS (
  SELECT pmid, node, total, regexp_replace(node, '\.[^.]*$', '') AS parent
  FROM article_nodes JOIN node_totals USING (node) WHERE contains(node, '.'))
SELECT parent, a.node AS node_a, b.node AS node_b, count(*) AS articles,
       count(*) / (a.total + b.total - count(*)) AS jaccard
FROM children a JOIN children b USING (pmid, parent) WHERE a.node < b.node
GROUP BY parent, a.node, b.node, a.total, b.total
