SELECT row_number() OVER (ORDER BY row_no) AS sk_origem, $id(id_origem) AS id_origem,
    origem AS nome_origem,
    coalesce((
        SELECT arg_min(class_name, rule_id) FROM classification_rules
        WHERE rule_set = 'origem' AND contains(upper($fold(origem)), match_text)
    ), 'Lançamento Avulso') AS tipo_origem,
    true AS ativo
FROM (SELECT DISTINCT ON (origem) * FROM entries ORDER BY row_no)
