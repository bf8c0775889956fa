SELECT series_id, dim, count(*) AS n_frames, avg(x) AS mean
FROM {feature_values}
GROUP BY ALL
