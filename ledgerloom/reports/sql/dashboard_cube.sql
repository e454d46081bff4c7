SELECT grouping(instituicao, month_start, forma_pagamento)::INT AS rolled_up,
    instituicao, month_start, forma_pagamento, count(*) AS entries,
    sum(received)::DECIMAL(28,2) AS inflow, sum(paid)::DECIMAL(28,2) AS outflow,
    sum(received - paid)::DECIMAL(28,2) AS net, count(DISTINCT named_supplier) AS suppliers
FROM entries GROUP BY CUBE (instituicao, month_start, forma_pagamento)
HAVING count(*) > 0
