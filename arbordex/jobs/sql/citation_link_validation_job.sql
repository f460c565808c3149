WITH RECURSIVE checked AS (
  SELECT l.*,
         CASE WHEN l.ref_pmid IS NULL THEN 'no_target'
              WHEN a.pmid IS NULL OR b.pmid IS NULL THEN 'unknown'
              WHEN l.pmid = l.ref_pmid THEN 'self'
              WHEN b.pub_year > a.pub_year THEN 'future' END AS fault
  FROM (SELECT pmid, ref_type, ref_pmid, count(*) AS copies FROM citation_links GROUP BY ALL) l
  LEFT JOIN newest_records a ON a.pmid = l.pmid
  LEFT JOIN newest_records b ON b.pmid = l.ref_pmid),
sound AS (SELECT pmid, ref_pmid FROM checked WHERE ref_type = 'Cites' AND fault IS NULL),
chains(first_pmid, last_pmid) AS (
  SELECT * FROM sound
  UNION
  SELECT first_pmid, ref_pmid FROM chains JOIN sound ON pmid = last_pmid)
SELECT pmid, ref_type, ref_pmid, copies,
       coalesce(fault, if(ref_type = 'Cites' AND last_pmid IS NOT NULL, 'circular', 'ok')) AS status
FROM checked LEFT JOIN chains ON first_pmid = ref_pmid AND last_pmid = pmid
