WITH sized AS (
  SELECT *, count(*) OVER (PARTITION BY pmid) AS n FROM article_descriptors QUALIFY n >= 6),
related AS (
  SELECT a.pmid, b.pmid AS related_pmid, count(*) / (a.n + b.n - count(*)) AS similarity
  FROM sized a JOIN sized b USING (descriptor_ui) WHERE a.pmid <> b.pmid
  GROUP BY a.pmid, b.pmid, a.n, b.n HAVING 5 * count(*) >= 3 * (a.n + b.n - count(*)))
SELECT *,
       (row_number() OVER (PARTITION BY pmid ORDER BY similarity DESC, related_pmid))::INTEGER
         AS place
FROM related QUALIFY place <= 5
