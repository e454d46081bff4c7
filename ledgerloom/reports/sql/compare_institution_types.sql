WITH typed AS (
    SELECT *, coalesce((
        SELECT arg_min(class_name, rule_id) FROM classification_rules
        WHERE rule_set = 'instituicao' AND contains(upper($fold(instituicao)), match_text)
    ), 'Outros') AS kind
    FROM entries
)
SELECT month_start,
    sum(if(kind = 'Igreja', received, 0))::DECIMAL(28,2) AS igreja_inflow,
    sum(if(kind = 'Igreja', paid, 0))::DECIMAL(28,2) AS igreja_outflow,
    (igreja_inflow - igreja_outflow)::DECIMAL(28,2) AS igreja_net,
    sum(if(kind = 'Junta Missionária', received, 0))::DECIMAL(28,2) AS junta_inflow,
    sum(if(kind = 'Junta Missionária', paid, 0))::DECIMAL(28,2) AS junta_outflow,
    (junta_inflow - junta_outflow)::DECIMAL(28,2) AS junta_net,
    (sum(received) - igreja_inflow - junta_inflow)::DECIMAL(28,2) AS outros_inflow,
    (sum(paid) - igreja_outflow - junta_outflow)::DECIMAL(28,2) AS outros_outflow,
    (outros_inflow - outros_outflow)::DECIMAL(28,2) AS outros_net
FROM typed GROUP BY month_start
