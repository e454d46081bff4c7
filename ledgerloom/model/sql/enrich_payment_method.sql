SELECT sk AS sk_forma_pagamento, member AS forma_pagamento,
    coalesce(class_name, 'Outros') AS categoria_forma,
    CASE WHEN rule_id IS NULL THEN false ELSE eh_eletronico END AS eh_eletronico, ordem_exibicao
FROM members LEFT JOIN classification_rules
    ON rule_set = 'forma_pagamento' AND contains(upper($fold(member)), match_text)
WHERE dimension = 'forma_pagamento'
QUALIFY row_number() OVER (PARTITION BY sk ORDER BY rule_id) = 1
