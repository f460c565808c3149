-- The delivered vocabulary lines as fields. Every second stretch between quotes is unquoted, and
-- only there does a comma separate fields.
line_fields AS (
  SELECT line_no, line_text, nullif(f[1], '') AS descriptor_ui,
         nullif(f[2], '') AS descriptor_name, nullif(f[3], '') AS tree_number
  FROM (
    SELECT *, string_split(array_to_string(list_transform(
             string_split(line_text, '"'),
             lambda stretch, n: if(n % 2 = 1, replace(stretch, ',', chr(10)), stretch)), ''),
           chr(10)) AS f
    FROM vocabulary_lines))

next_vocabulary AS (
  SELECT line_no, descriptor_ui, descriptor_name, tree_number
  FROM line_fields WHERE descriptor_ui IS NOT NULL AND tree_number IS NOT NULL)

next_closure AS (
  SELECT DISTINCT descriptor_ui, array_to_string(s[1:n], '.') AS node
  FROM (SELECT descriptor_ui, s, unnest(generate_series(1, len(s))) AS n
        FROM (SELECT *, string_split(rtrim(tree_number, '.'), '.') AS s FROM next_vocabulary))
  WHERE node <> '')

next_name_of AS (
  SELECT tree_number AS node, last(descriptor_name ORDER BY line_no) AS node_name
  FROM next_vocabulary GROUP BY tree_number)

placements AS (
  SELECT DISTINCT descriptor_ui, rtrim(tree_number, '.') AS path FROM vocabulary)

placement_nodes AS (
  SELECT descriptor_ui, path, array_to_string(string_split(path, '.')[1:n], '.') AS node
  FROM (SELECT *, unnest(generate_series(1, len(string_split(path, '.')))) AS n FROM placements)
  WHERE node <> '')

closure AS (
  SELECT DISTINCT descriptor_ui, node FROM placement_nodes)

name_of AS (
  SELECT tree_number AS node, last(descriptor_name ORDER BY line_no) AS node_name
  FROM vocabulary GROUP BY tree_number)

subtree_descriptors AS (
  SELECT DISTINCT descriptor_ui FROM placements WHERE starts_with(path, 'A11.'))

narrower_than AS (
  SELECT DISTINCT b.descriptor_ui AS narrow, a.descriptor_ui AS broad
  FROM placements a JOIN placements b
    ON split_part(a.path, '.', 1) = split_part(b.path, '.', 1)
  WHERE starts_with(b.path, a.path || '.') AND a.descriptor_ui <> b.descriptor_ui)

heading_entries AS (
  SELECT pmid, h.descriptor_ui, h.major_topic, h.qualifiers
  FROM (SELECT pmid, unnest(headings) AS h FROM citations))

newest_records AS (
  SELECT * FROM citations
  QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY pmid_version DESC) = 1)

article_descriptors AS (
  SELECT DISTINCT pmid, descriptor_ui FROM heading_entries
  WHERE descriptor_ui IN (SELECT descriptor_ui FROM vocabulary))

article_nodes AS (
  SELECT DISTINCT pmid, node FROM article_descriptors JOIN closure USING (descriptor_ui))

article_branches AS (
  SELECT pmid, node AS branch FROM article_nodes WHERE NOT contains(node, '.'))

node_totals AS (
  SELECT node, count(*) AS total FROM article_nodes GROUP BY node)

descriptor_totals AS (
  SELECT descriptor_ui, count(*) AS total FROM article_descriptors GROUP BY descriptor_ui)

-- Each pair of descriptors that share an article, in both orders.
descriptor_pairs AS (
  SELECT p.*, ta.total AS total_a, tb.total AS total_b
  FROM (SELECT x.descriptor_ui AS a, y.descriptor_ui AS b, count(*) AS shared
        FROM article_descriptors x JOIN article_descriptors y USING (pmid)
        WHERE x.descriptor_ui <> y.descriptor_ui GROUP BY ALL) p
  JOIN descriptor_totals ta ON ta.descriptor_ui = p.a
  JOIN descriptor_totals tb ON tb.descriptor_ui = p.b)

article_links AS (
  SELECT DISTINCT pmid, ref_pmid FROM citation_links
  WHERE ref_type = 'Cites' AND pmid <> ref_pmid
    AND pmid IN (SELECT pmid FROM citations) AND ref_pmid IN (SELECT pmid FROM citations))

winning_updates AS (
  SELECT * FROM citation_updates
  QUALIFY row_number() OVER (
    PARTITION BY pmid ORDER BY revised_at DESC NULLS LAST, update_id DESC) = 1)

current_entries AS (
  SELECT pmid, descriptor_ui, major_topic FROM heading_entries
  WHERE pmid NOT IN (SELECT pmid FROM citation_updates)
  UNION ALL
  SELECT pmid, h.descriptor_ui, h.major_topic
  FROM (SELECT pmid, unnest(headings) AS h FROM winning_updates WHERE change_kind <> 'delete'))

current_nodes AS (
  SELECT DISTINCT pmid, node FROM current_entries JOIN closure USING (descriptor_ui))

-- The saved searches that ask for something, without null lists and null entries.
active_searches AS (
  SELECT * FROM (
    SELECT search_id, list_distinct(coalesce(all_of, [])) AS all_of,
           list_distinct(coalesce(any_of, [])) AS any_of,
           list_distinct(coalesce(none_of, [])) AS none_of
    FROM subject_searches)
  WHERE len(all_of) + len(any_of) > 0)
