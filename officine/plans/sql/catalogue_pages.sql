SELECT row_number() OVER (ORDER BY denomination NULLS FIRST, cis NULLS FIRST, titulaire NULLS FIRST) AS row_no,
    (row_no + 99) // 100 AS page_no, cis, denomination, titulaire
FROM specialites
