WITH counts AS (
  SELECT node, split_part(node, '.', 1) AS branch,
         count(*) FILTER (pub_year BETWEEN 2009 AND 2013) AS earlier_articles,
         count(*) FILTER (pub_year BETWEEN 2014 AND 2018) AS recent_articles,
         (recent_articles + 1) / (earlier_articles + 1) AS growth
  FROM article_nodes JOIN newest_records USING (pmid)
  WHERE contains(node, '.') GROUP BY node HAVING recent_articles >= 5)
SELECT branch,
       (row_number() OVER (PARTITION BY branch ORDER BY growth DESC, recent_articles DESC, node))
         ::INTEGER AS place,
       node AS tree_number, node_name, earlier_articles, recent_articles, growth
FROM counts LEFT JOIN name_of USING (node) QUALIFY place <= 10
