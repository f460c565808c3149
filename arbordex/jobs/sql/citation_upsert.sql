SELECT pmid, update_id, pmid_version, journal_id, pub_year, title,
       coalesce(len(headings), 0)::INTEGER AS heading_count
FROM (FROM winning_updates WHERE change_kind <> 'delete'
      UNION ALL BY NAME
      FROM newest_records ANTI JOIN citation_updates USING (pmid))
