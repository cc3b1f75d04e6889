-- The distinct bars with a finite close.
SELECT DISTINCT * FROM bar_history WHERE isfinite(close)
