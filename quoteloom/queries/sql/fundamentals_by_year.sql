WITH yearly AS (
    SELECT * FROM {{sheet_columns}}
    QUALIFY fetched_on = max(fetched_on) OVER (PARTITION BY symbol)
        AND cell_no = min(cell_no) OVER (PARTITION BY symbol, fetched_on, fiscal_year)
        AND fiscal_year IS NOT NULL
)
SELECT yearly.* EXCLUDE (fetched_on, cell_no), yearly.roe - prior.roe AS roe_change
FROM yearly LEFT JOIN yearly AS prior
  ON prior.symbol = yearly.symbol AND prior.fiscal_year = yearly.fiscal_year - 1
