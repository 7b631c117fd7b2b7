-- The minutes after the earliest `time` of `clock` and not after the latest.
SELECT * FROM ({{all_ticks}}) WHERE window_end <= (SELECT max(time) FROM clock)
