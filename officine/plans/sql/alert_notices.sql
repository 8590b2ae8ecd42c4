SELECT nullif(regexp_extract(lien_html, '[hH][rR][eE][fF]=("[^"]*"|''[^'']*'')', 1), '')[2:-2] AS url,
    count(*) AS nb_alertes, count(DISTINCT cis) AS nb_medicaments, count(DISTINCT titulaire) AS nb_laboratoires,
    max(id) AS last_id
FROM alertes LEFT JOIN specialites USING (cis) GROUP BY url
