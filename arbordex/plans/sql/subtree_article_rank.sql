WITH RECURSIVE members AS (
  SELECT DISTINCT pmid, pmid IN (
    SELECT pmid FROM article_descriptors JOIN subtree_descriptors USING (descriptor_ui)
  ) AS in_subtree
  FROM citations),
bases AS (SELECT *, if(in_subtree, 1 / count_if(in_subtree) OVER (), 0) AS base FROM members),
-- An article that cites none sends its score to a null target. The moves of share 0 keep every
-- article in every step.
moves AS (
  SELECT pmid, ref_pmid AS target, 1 / count(*) OVER (PARTITION BY pmid) AS share
  FROM members LEFT JOIN article_links USING (pmid)
  UNION ALL SELECT pmid, pmid, 0 FROM members),
scores (step, pmid, score) AS (
  SELECT 0, pmid, base FROM bases
  UNION ALL
  SELECT step + 1, target, 0.85 * received + (0.15 + 0.85 * stranded) * base
  FROM (SELECT step, target, sum(score * share) AS received,
               sum(if(target IS NULL, sum(score * share), 0)) OVER () AS stranded
        FROM scores JOIN moves USING (pmid) WHERE step < 20 GROUP BY step, target)
  JOIN bases ON bases.pmid = target)
SELECT pmid, in_subtree, score FROM scores JOIN bases USING (pmid) WHERE step = 20
