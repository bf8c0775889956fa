WITH numbers AS {feature_values}
SELECT series_id, i.dim AS dim_i, j.dim AS dim_j, covar_pop(i.x, j.x) AS covariance
FROM numbers AS i JOIN numbers AS j USING (series_id, frame_idx)
GROUP BY ALL
