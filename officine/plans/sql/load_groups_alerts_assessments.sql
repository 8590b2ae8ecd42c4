SELECT * FROM (
    SELECT feed AS table_name,
        (SELECT coalesce(max(id), 0) FROM stored_rows WHERE stored_rows.feed = records.feed) + record_no AS id,
        fields[if(feed = 'generiques', 3, 1)] AS cis, fields, fetched_at AS updated_at
    FROM records WHERE last_load
    UNION ALL
    SELECT feed, id, cis, fields, updated_at FROM stored_rows ANTI JOIN usable USING (feed)
)
WHERE table_name IN ('generiques', 'alertes', 'smr', 'asmr')
