SELECT row_no, entry_date AS data, e.account_key, sk_conta, nome_conta, banco
FROM (SELECT *, coalesce($account(conta).number, conta) AS account_key FROM entries) e
LEFT JOIN account_versions v ON v.instituicao = e.instituicao AND v.account_key = e.account_key
    AND valido_de <= entry_date AND entry_date < coalesce(valido_ate, DATE '9999-01-01')
