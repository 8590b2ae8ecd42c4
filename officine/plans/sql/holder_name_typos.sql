-- Two names are one edit apart if their common start and their common end leave at most one character of each.
SELECT a.titulaire AS name_a, b.titulaire AS name_b, a.nb AS nb_a, b.nb AS nb_b
FROM holder_sizes a JOIN holder_sizes b
    ON a.titulaire < b.titulaire AND abs(length(a.titulaire) - length(b.titulaire)) <= 1
WHERE list_bool_or([
    left(a.titulaire, place - 1) = left(b.titulaire, place - 1)
    AND right(a.titulaire, greatest(length(a.titulaire), length(b.titulaire)) - place)
        = right(b.titulaire, greatest(length(a.titulaire), length(b.titulaire)) - place)
    FOR place IN generate_series(1, greatest(length(a.titulaire), length(b.titulaire)))
])
