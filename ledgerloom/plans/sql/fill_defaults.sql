SELECT row_no, tipo, codigo_categoria, categoria, codigo_item, item, conta, centro_custo,
    forma_pagamento, fornecedor, pessoa, origem
FROM entries
