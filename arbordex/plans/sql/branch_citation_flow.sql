WITH sized AS (SELECT *, count(*) OVER (PARTITION BY pmid) AS n FROM article_branches)
SELECT a.branch AS from_branch, b.branch AS to_branch, count(*) AS links,
       sum(1 / (a.n * b.n)) AS weight
FROM article_links l JOIN sized a ON a.pmid = l.pmid JOIN sized b ON b.pmid = l.ref_pmid
GROUP BY ALL
