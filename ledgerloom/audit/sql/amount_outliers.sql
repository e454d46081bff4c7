WITH sized AS (
    SELECT row_no, instituicao, codigo_item, if(signed > 0, 'in', 'out') AS side, abs(signed) AS size
    FROM entries WHERE signed <> 0
),
centred AS (
    SELECT *, count(*) OVER alike AS group_entries, median(size::DECIMAL(24,4)) OVER alike AS middle
    FROM sized WINDOW alike AS (PARTITION BY instituicao, codigo_item, side)
),
spread AS (
    SELECT *, median(abs(size - middle)) OVER (PARTITION BY instituicao, codigo_item, side) AS deviation
    FROM centred
)
SELECT row_no, instituicao, codigo_item, side, size AS amount, group_entries,
    middle::DOUBLE AS median_amount, deviation::DOUBLE AS median_deviation, (size - middle) / deviation AS score
FROM spread
WHERE group_entries >= 8 AND deviation > 0 AND abs(size - middle) > 10 * deviation
