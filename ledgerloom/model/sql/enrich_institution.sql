SELECT sk AS sk_instituicao, member AS nome_instituicao,
    regexp_replace(lower(member), '[ -]', '_', 'g') AS nome_instituicao_normalizado,
    coalesce((
        SELECT arg_min(class_name, rule_id) FROM classification_rules
        WHERE rule_set = 'instituicao' AND contains(upper($fold(member)), match_text)
    ), 'Outros') AS tipo_instituicao,
    TIMESTAMP '2027-01-01' AS data_cadastro
FROM members
WHERE dimension = 'instituicao'
