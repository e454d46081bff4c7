SELECT row_no, abs(signed) / median(abs(signed)::DOUBLE) OVER (PARTITION BY codigo_item) AS times_median
FROM entries WHERE signed <> 0
