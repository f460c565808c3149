SELECT grouping(branch, pub_year, lang)::INTEGER AS total_level, branch, pub_year, lang,
       count(DISTINCT pmid) AS articles
FROM article_branches JOIN newest_records USING (pmid)
GROUP BY CUBE (branch, pub_year, lang) HAVING count(*) > 0
