WITH series AS (
    SELECT form, row_id, heads, unnest(['sales', 'profit', 'loss']) AS measure,
        unnest([ofp_valuenearestyear, ofp_profit_nearestyear, ofp_loss_nearestyear]) AS near,
        unnest([ofp_valuemiddleyear, ofp_profitmiddleyear, ofp_loss_middleyear]) AS mid,
        unnest([ofp_valuefurthestyear, ofp_profitfurthestyear, ofp_loss_furthestyear]) AS far,
        unnest([ofp_valuenearestyear_refused, ofp_profit_nearestyear_refused,
            ofp_loss_nearestyear_refused]) AS refused
    FROM {{consenting}}
), given AS (
    SELECT * REPLACE (nullif(near, 0) AS near, nullif(mid, 0) AS mid, nullif(far, 0) AS far) FROM series
)
SELECT form, row_id, measure, list_count([near, mid, far])::INTEGER AS data_years,
    round_even(near / nullif(heads, 0) * 10, 0) / 10 AS per_head,
    if(measure = 'sales', NULL, round_even((coalesce(near, 0) + coalesce(mid, 0) + coalesce(far, 0))
        / nullif(data_years, 0) * 10, 0) / 10) AS amount_avg,
    round_even((near - far) / far * 1000, 0) / 1000 AS far_near,
    round_even((mid - far) / far * 1000, 0) / 1000 AS far_mid,
    round_even((near - mid) / mid * 1000, 0) / 1000 AS mid_near,
    round_even((coalesce(far_near, 0) + coalesce(far_mid, 0) + coalesce(mid_near, 0))
        / nullif(list_count([far_near, far_mid, mid_near]), 0) * 1000, 0) / 1000 AS trend_avg,
    CASE WHEN refused = 99 THEN 'Refused to answer' WHEN trend_avg > 0 THEN 'Increase'
        WHEN trend_avg = 0 THEN 'No Change' WHEN trend_avg < 0 THEN 'Decrease'
        ELSE 'Insufficient ' || if(form = 'farmer', measure || ' ', '') || 'financial data' END AS trend_desc
FROM given
