SELECT titulaire, nb FROM holder_sizes
ORDER BY nb DESC, titulaire LIMIT 10
