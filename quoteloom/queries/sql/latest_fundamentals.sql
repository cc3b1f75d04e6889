SELECT * FROM {{sheet_ratios}} QUALIFY fetched_on = max(fetched_on) OVER (PARTITION BY symbol)
