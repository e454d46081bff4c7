SELECT forma_pagamento, tipo AS tipo_lancamento, count(*) AS entries, count(signed) AS valued_entries,
    coalesce(sum(signed), 0)::DECIMAL(28,2) AS total, avg(signed) AS average
FROM entries GROUP BY ALL
