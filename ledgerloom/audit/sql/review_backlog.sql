SELECT instituicao, $id(id_pessoa_realizou_lancamento) AS author_id, count(*) AS entries,
    count(*) FILTER (NOT reviewed) AS unreviewed,
    coalesce(sum(abs(amount)) FILTER (NOT reviewed), 0)::DECIMAL(28,2) AS unreviewed_amount,
    min(entry_date) FILTER (NOT reviewed) AS oldest_unreviewed,
    count(*) FILTER (reviewed AND $time(data_ultima_alteracao)::DATE > $time(data_conferencia)::DATE)
        AS changed_after_review,
    count(*) FILTER ($time(data_criacao)::DATE - entry_date > 30) AS booked_late
FROM (SELECT *, coalesce(upper(trim(conferido, ' ')) = 'SIM', false) AS reviewed FROM entries)
GROUP BY ALL
