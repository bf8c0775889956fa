SELECT message, date_trunc('hour', hit_time) AS hour_start, count(*) AS n_messages, count(DISTINCT hit_time) AS n_times
FROM {well_formed_alerts}
GROUP BY ALL
