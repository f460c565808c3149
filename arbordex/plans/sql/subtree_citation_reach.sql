WITH RECURSIVE reached (pmid, hops, start_pmid) USING KEY (pmid) AS (
  SELECT DISTINCT pmid, 0, pmid
  FROM article_descriptors JOIN subtree_descriptors USING (descriptor_ui)
  UNION ALL
  SELECT ref_pmid, min(hops) + 1, min(start_pmid) FROM reached JOIN article_links USING (pmid)
  WHERE ref_pmid NOT IN (SELECT pmid FROM recurring.reached) GROUP BY ref_pmid)
SELECT * FROM reached
