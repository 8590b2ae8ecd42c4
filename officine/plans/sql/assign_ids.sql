SELECT row_number() OVER (ORDER BY load_no, line_id) AS id, delivery_id,
    fields[1] AS cis, fields[2] AS type_info, fields[3] AS lien_html
FROM records WHERE feed = 'alertes'
