WITH counted AS (
  SELECT pmid, journal_id, branch FROM article_branches JOIN newest_records USING (pmid)
  WHERE journal_id IS NOT NULL),
journals AS (SELECT journal_id, count(DISTINCT pmid) AS in_journal FROM counted GROUP BY ALL),
branches AS (
  SELECT branch, count(*) / (SELECT count(DISTINCT pmid) FROM counted) AS overall
  FROM counted GROUP BY branch)
SELECT journal_id, branch, count(*) AS articles, count(*) / in_journal AS share,
       count(*) / in_journal / overall AS specialization
FROM counted JOIN journals USING (journal_id) JOIN branches USING (branch)
GROUP BY journal_id, branch, in_journal, overall
