SELECT sk AS sk_conta, member AS nome_conta, parts.bank AS banco, parts.code AS codigo_tipo,
    coalesce((
        SELECT arg_min(class_name, rule_id) FROM classification_rules
        WHERE rule_set = 'tipo_conta' AND contains(parts.code, match_text)
    ), 'Outros') AS tipo_conta,
    parts.number AS numero_conta
FROM (SELECT *, $account(member) AS parts FROM members WHERE dimension = 'conta')
