SELECT alertes.*, denomination, titulaire, etat_commercialisation FROM alertes LEFT JOIN specialites USING (cis)
ORDER BY id DESC LIMIT 100
