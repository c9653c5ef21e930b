WITH sizes AS (
    SELECT *, greatest(coalesce(shed_num_count, 0), 0) AS sheds,
        [shed_size_1, shed_size_2, shed_size_3, shed_size_4, shed_size_5, shed_size_6][1:sheds] AS counted,
        if(form = 'farmer', MAP {1: 0.093, 2: 1, 3: 10000, 4: 4047},
            MAP {1: 0.0929, 2: 1, 3: 10000, 4: 4046.86, 5: 0.8361, 97: -1}) AS factors
    FROM {{consenting}}
)
SELECT form, row_id,
    CASE WHEN sheds = 0 THEN 0 WHEN list_count(counted) = sheds THEN list_sum(counted) END AS shed_size_total,
    shed_size_total * nullif(coalesce(factors[ofp_asset_shed_um], 1), -1) AS ofp_asset_shed_size_converted,
    land_comm_size * nullif(coalesce(factors[land_comm_um], 1), -1) AS land_comm_size_converted,
    land_ag_size * nullif(coalesce(factors[land_ag_um], 1), -1) AS land_ag_size_converted,
    if(ofp_asset_shed_size_know = 1, ofp_asset_shed_size_converted, NULL) AS total_warehouses,
    if(land_comm_know = 1, land_comm_size_converted, NULL) AS total_land_comm,
    if(land_ag_know = 1, land_ag_size_converted, NULL) AS total_land_ag
FROM sizes
