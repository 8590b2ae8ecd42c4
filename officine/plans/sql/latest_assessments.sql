SELECT cis, benefit.day AS smr_date, benefit.grade AS valeur_smr, added.day AS asmr_date, added.grade AS valeur_asmr
FROM (FROM latest_opinions WHERE feed = 'smr') benefit
FULL JOIN (FROM latest_opinions WHERE feed = 'asmr') added USING (cis)
