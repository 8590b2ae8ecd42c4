WITH month_ends AS (
    SELECT month_start, feed, (
        SELECT count(*) FROM usable WHERE usable.feed = months.feed AND fetched_at < month_start + INTERVAL 1 MONTH
    ) AS after_load
    FROM (
        SELECT DISTINCT date_trunc('month', fetched_at)::DATE AS month_start,
            unnest(['specialites', 'presentations', 'generiques', 'alertes']) AS feed
        FROM deliveries
    ) months
)
SELECT month_start,
    count(fields) FILTER (feed = 'specialites') AS total_medicaments,
    count(fields) FILTER (feed = 'specialites' AND fields[7] = 'Commercialisée') AS commercialises,
    count(fields) FILTER (feed = 'alertes') AS alertes_retraits,
    count(DISTINCT fields[11]) FILTER (feed = 'specialites') AS laboratoires,
    count(DISTINCT fields[1]) FILTER (feed = 'generiques') AS groupes_generiques,
    count(DISTINCT fields[1]) FILTER (feed = 'presentations' AND fields[9] <> '') AS rembourses_secu
FROM month_ends LEFT JOIN states USING (feed, after_load)
GROUP BY month_start
