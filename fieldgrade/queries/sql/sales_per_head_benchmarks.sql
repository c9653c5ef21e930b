SELECT form, project, phase_pl, count(*) AS respondents, count(tenths) AS with_value,
    coalesce(if(form = 'farmer', avg(tenths), round_even(avg(tenths), 0)) / 10, 0) AS sales_per_head_avg,
    coalesce(if(form = 'farmer', round_even(quantile_cont(tenths, 0.75), 0) / 10,
        round_even(quantile_cont(tenths, 0.75) / 10, 0)), 0) AS sales_per_head_topq
FROM (SELECT *, round_even(nullif(ofp_valuenearestyear, 0) / nullif(heads, 0) * 10, 0) AS tenths FROM {{consenting}})
GROUP BY form, project, phase_pl
