WITH received AS (
  SELECT ref_pmid, count(DISTINCT pmid) AS n FROM citation_links
  WHERE ref_type = 'Cites' AND pmid <> ref_pmid GROUP BY ref_pmid),
memberships AS (
  SELECT pmid, pub_year, coalesce(n, 0) AS times_cited,
         avg(coalesce(n, 0)) OVER (PARTITION BY branch, pub_year) AS field_mean
  FROM article_branches JOIN newest_records USING (pmid) LEFT JOIN received ON ref_pmid = pmid
  WHERE pub_year IS NOT NULL)
SELECT pmid, pub_year, times_cited AS citations, avg(field_mean) AS expected_citations,
       times_cited / nullif(avg(field_mean), 0) AS impact
FROM memberships GROUP BY pmid, pub_year, times_cited
