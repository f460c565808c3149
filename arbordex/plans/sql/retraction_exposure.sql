WITH retracted AS (
  SELECT ref_pmid FROM citation_links WHERE ref_type = 'RetractionOf' AND pmid <> ref_pmid),
exposed AS (
  SELECT pmid FROM citation_links
  WHERE ref_type = 'Cites' AND pmid <> ref_pmid AND ref_pmid IN (FROM retracted))
SELECT node AS tree_number, node_name, count(*) AS articles,
       count(*) FILTER (pmid IN (FROM retracted)) AS retracted_articles,
       count(*) FILTER (pmid IN (FROM exposed)) AS citing_articles
FROM article_nodes LEFT JOIN name_of USING (node)
GROUP BY node, node_name HAVING retracted_articles + citing_articles > 0
