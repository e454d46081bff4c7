SELECT 'dim_' || dimension AS table_name, sk, member
FROM members
WHERE dimension IN ('instituicao', 'tipo_lancamento', 'conta', 'centro_custo', 'forma_pagamento')
