SELECT sk AS sk_fornecedor, member AS fornecedor FROM members WHERE dimension = 'fornecedor'
