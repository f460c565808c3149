WITH uses AS (
  SELECT pmid, pub_year,
         min(pub_year) OVER (PARTITION BY a.descriptor_ui, b.descriptor_ui) AS first_year
  FROM article_descriptors a JOIN article_descriptors b USING (pmid)
  JOIN newest_records USING (pmid)
  WHERE a.descriptor_ui < b.descriptor_ui AND pub_year IS NOT NULL)
SELECT pmid, pub_year, count(*) AS pairs, count(*) FILTER (first_year = pub_year) AS new_pairs,
       new_pairs / pairs AS novelty
FROM uses GROUP BY pmid, pub_year
