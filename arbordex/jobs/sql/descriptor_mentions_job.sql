WITH terms AS (
  SELECT DISTINCT descriptor_ui,
         regexp_extract_all(lower(nfc_normalize(descriptor_name)), '[\pL\pM\p{Nd}]+') AS term
  FROM vocabulary),
texts AS (
  SELECT pmid, is_title, regexp_extract_all(lower(nfc_normalize(text)), '[\pL\pM\p{Nd}]+') AS words
  FROM (SELECT pmid, unnest([true, false]) AS is_title, unnest([title, abstract_text]) AS text
        FROM newest_records)),
found AS (
  SELECT DISTINCT pmid, descriptor_ui, is_title, n
  FROM (SELECT *, unnest(generate_series(1, len(words))) AS n FROM texts)
  JOIN terms ON words[n] = term[1] WHERE words[n:n + len(term) - 1] = term)
SELECT pmid, descriptor_ui, count(*) FILTER (is_title) AS title_mentions,
       count(*) FILTER (NOT is_title) AS abstract_mentions,
       bool_or(h.pmid IS NOT NULL) AS is_heading
FROM found LEFT JOIN article_descriptors h USING (pmid, descriptor_ui)
GROUP BY pmid, descriptor_ui
