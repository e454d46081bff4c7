SELECT codigo_categoria, if(signed > 0, 'in', 'out') AS side, list_sort(list(abs(signed))) AS sizes
FROM entries WHERE signed <> 0 GROUP BY ALL
