SELECT symbol, pe_ratio, pb_ratio, roe, de_ratio, current_ratio,
       strftime(fetched_on, '%Y') AS year, printf('%02d', week(fetched_on)) AS week
FROM {{sheet_ratios}}
ANTI JOIN (FROM {{first_failures}} WHERE screen = 'default') USING (symbol, fetched_on)
WHERE fetched_on = (SELECT max(fetched_on) FROM ratio_sheets)
