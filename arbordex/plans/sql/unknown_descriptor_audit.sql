WITH known AS (SELECT DISTINCT descriptor_ui AS likely_ui FROM vocabulary)
SELECT descriptor_ui, count(*) AS headings, count(DISTINCT pmid) AS articles,
       count(DISTINCT pmid) FILTER (major_topic = 'Y') AS major_articles, likely_ui
FROM heading_entries ANTI JOIN vocabulary USING (descriptor_ui)
LEFT JOIN known ON likely_ui = translate(
  trim(descriptor_ui, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY descriptor_ui, likely_ui
