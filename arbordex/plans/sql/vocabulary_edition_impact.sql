WITH next_nodes AS (
  SELECT DISTINCT pmid, node FROM heading_entries JOIN next_closure USING (descriptor_ui))
SELECT node AS tree_number, count(o.pmid) AS old_articles, count(n.pmid) AS new_articles,
       count(*) - count(o.pmid) AS gained, count(*) - count(n.pmid) AS lost
FROM article_nodes o FULL JOIN next_nodes n USING (pmid, node)
GROUP BY 1 HAVING gained + lost > 0
