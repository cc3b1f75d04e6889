-- Every cell position of every sheet with its year, if positive, and its five ratios.
WITH sheet_rows AS (
    SELECT *,
           row_idx = min(row_idx) OVER label AS is_first,
           row_idx = max(row_idx) OVER label AS is_last
    FROM ratio_sheets
    WINDOW label AS (PARTITION BY symbol, fetched_on, item_en)
), input_texts AS (
    SELECT symbol, fetched_on, item_en, is_first, is_last,
           unnest(cells) AS text, generate_subscripts(cells, 1)::INT AS cell_no
    FROM sheet_rows
)
SELECT symbol, fetched_on,
       trunc(max(number) FILTER (item_en = 'Ratio Year Id' AND is_first AND number >= 1))::BIGINT
           AS fiscal_year,
       cell_no,
       max(number) FILTER (item_en = 'P/E' AND is_last) AS pe_ratio,
       max(number) FILTER (item_en = 'P/B' AND is_last) AS pb_ratio,
       max(number) FILTER (item_en = 'ROE (%)' AND is_last) AS roe,
       max(number) FILTER (item_en = 'Debt/Equity' AND is_last) AS de_ratio,
       max(number) FILTER (item_en = 'Current Ratio' AND is_last) AS current_ratio
FROM {{numbers}}
GROUP BY symbol, fetched_on, cell_no
