WITH RECURSIVE families (head, member) AS (
  SELECT DISTINCT descriptor_ui, descriptor_ui FROM vocabulary
  UNION
  SELECT head, narrow FROM families JOIN narrower_than ON broad = member)
SELECT head AS descriptor_ui, count(DISTINCT member) - 1 AS narrower,
       count(DISTINCT pmid) AS articles
FROM families LEFT JOIN article_descriptors a ON a.descriptor_ui = member
GROUP BY head
