SELECT form, row_id, project, phase_pl,
    coalesce(COLUMNS('^(trucksize_.*)$') || if(form = 'farmer', '.0', ''), 'N/A') AS "\1_label",
    if(bool_or(ofp_asset_truck = 1) OVER (PARTITION BY form, project, phase_pl), 'Yes', 'No')
        AS total_truck_label
FROM {{consenting}}
