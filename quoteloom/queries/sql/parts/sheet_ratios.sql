-- Every usable sheet's ratios of its latest year.
SELECT * FROM {{sheet_columns}}
QUALIFY row_number() OVER (
    PARTITION BY symbol, fetched_on
    ORDER BY fiscal_year DESC NULLS LAST, if(fiscal_year IS NULL, -cell_no, cell_no)
) = 1
