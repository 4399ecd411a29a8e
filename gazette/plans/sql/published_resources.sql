-- uses: public_entries
SELECT kind, topic, label, identifier, title, is_current_issue IS TRUE AS is_current_issue, modified, landing_page
FROM public_entries
