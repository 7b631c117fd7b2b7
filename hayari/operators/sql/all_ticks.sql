-- The minutes from the first after the earliest `time` of `clock` to the first after the latest.
SELECT unnest(generate_series(
    date_trunc('minute', min(time)) + INTERVAL 1 MINUTE,
    max(time) + INTERVAL 1 MINUTE,
    INTERVAL 1 MINUTE)) AS window_end
FROM clock
