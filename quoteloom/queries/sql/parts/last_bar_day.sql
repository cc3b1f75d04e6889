-- The time of the newest bar.
SELECT max(time) FROM bar_history
