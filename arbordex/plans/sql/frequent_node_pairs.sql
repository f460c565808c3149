WITH corpus AS (SELECT count(DISTINCT pmid) AS n FROM article_nodes),
frequent AS (
  SELECT pmid, node FROM article_nodes JOIN node_totals USING (node)
  WHERE 50 * total >= (SELECT n FROM corpus))
SELECT a.node AS node_a, b.node AS node_b, count(*) AS approx_articles
FROM frequent a JOIN frequent b USING (pmid)
WHERE a.node < b.node AND split_part(a.node, '.', 1) <> split_part(b.node, '.', 1)
GROUP BY a.node, b.node HAVING 50 * count(*) >= (SELECT n FROM corpus)
