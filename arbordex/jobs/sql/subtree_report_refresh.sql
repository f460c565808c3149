WITH counts AS (
  SELECT node, count(b.pmid) AS count_before, count(*) - count(b.pmid) AS gained,
         count(*) - count(a.pmid) AS lost, count(a.pmid) AS count_after
  FROM article_nodes b FULL JOIN current_nodes a USING (pmid, node) GROUP BY 1)
SELECT node AS tree_number, node_name, count_before, gained, lost, count_after
FROM counts LEFT JOIN name_of USING (node) WHERE starts_with(node, 'A11.')
