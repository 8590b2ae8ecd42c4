SELECT fields[1] AS cis, fields[2] AS type_info, fields[3] AS lien_html,
    arg_min(delivery_id, load_no) AS delivery_id, min(fetched_at) AS first_seen
FROM records
WHERE feed = 'alertes' AND list_count(fields) > 0 AND NOT EXISTS (
    FROM stored_rows known WHERE known.feed = 'alertes' AND known.fields IS NOT DISTINCT FROM records.fields
)
GROUP BY fields
