-- Every priced bar with its indicators.
WITH input_bars AS {{priced_bars}}
SELECT * FROM {{indicators}}
