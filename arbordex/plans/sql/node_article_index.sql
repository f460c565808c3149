SELECT node AS tree_number, page_no, min(pmid) AS first_pmid, max(pmid) AS last_pmid,
       count(*)::INTEGER AS articles, string_agg(pmid::VARCHAR, ' ' ORDER BY pmid) AS pmids
FROM (SELECT *, (row_number() OVER (PARTITION BY node ORDER BY pmid) + 999) // 1000 AS page_no
      FROM article_nodes)
GROUP BY node, page_no
