SELECT element_type, z_order, count(*) AS n_features FROM {{feature_z_order}} GROUP BY ALL
