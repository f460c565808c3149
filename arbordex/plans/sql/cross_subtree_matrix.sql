SELECT a.node AS node_a, b.node AS node_b, count(*) AS articles, min(pub_year) AS first_year
FROM article_nodes a JOIN article_nodes b USING (pmid) JOIN newest_records USING (pmid)
WHERE starts_with(a.node, 'A11.') AND starts_with(b.node, 'C04.') GROUP BY ALL
