WITH members AS (
    SELECT *, min(day) FILTER (NOT originator) OVER (PARTITION BY id_groupe) AS first_generic_date
    FROM group_members JOIN specialites USING (cis) JOIN slashed_days ON text = date_amm
)
SELECT id_groupe, min(day) FILTER (originator) AS originator_date, first_generic_date,
    (first_generic_date - originator_date)::INT AS delay_days,
    count(*) FILTER (NOT originator AND day <= first_generic_date + 365) AS first_year_generics
FROM members GROUP BY id_groupe, first_generic_date HAVING originator_date IS NOT NULL
