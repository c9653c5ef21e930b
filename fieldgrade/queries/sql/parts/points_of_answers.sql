-- Question points for the caller's table "answers": form, row_id, name, value.
WITH readings AS (
    SELECT who.row_id, rule.*,
        CASE WHEN try_cast(parent.value AS DOUBLE) = 0 THEN '0'
            WHEN rule.fill_zero THEN coalesce(own.value, '0') ELSE own.value END AS answer,
        try_cast(answer AS DOUBLE) AS number,
        rule.applies_if = '' OR coalesce(try_cast(switch.value AS DOUBLE) = 1, false) AS applies,
        try_cast(whole.value AS DOUBLE) AS base
    FROM (SELECT DISTINCT form, row_id FROM answers) AS who
    JOIN scorecard_rules AS rule USING (form)
    LEFT JOIN answers AS own
        ON own.form = who.form AND own.row_id = who.row_id AND own.name = rule.input_column
    LEFT JOIN answers AS parent
        ON parent.form = who.form AND parent.row_id = who.row_id AND parent.name = rule.zero_if
    LEFT JOIN answers AS switch
        ON switch.form = who.form AND switch.row_id = who.row_id AND switch.name = rule.applies_if
    LEFT JOIN answers AS whole
        ON whole.form = who.form AND whole.row_id = who.row_id AND whole.name = rule.base_column
)
SELECT form, row_id, question, category, question_weight, category_weight, min(rule_id) AS position,
    CASE rule_kind
        WHEN 'choice' THEN coalesce(max(points) FILTER (code = number), 0)
        WHEN 'present' THEN if(count(answer) > 0, 100, 0)
        WHEN 'checklist' THEN if(count(answer) = count(*), sum(number * points), NULL)
        WHEN 'first_match' THEN if(count(answer) = 0, 100,
            coalesce(arg_min(points, rule_id) FILTER (contains(answer, code::VARCHAR)), 0))
        WHEN 'share' THEN CASE
            WHEN NOT bool_or(applies) THEN 0
            WHEN NOT bool_or(applies AND answer IS NULL) THEN
                sum(number) FILTER (applies) / nullif(count(*) FILTER (applies) * max(base), 0) * 100
        END
    END AS earned
FROM readings
GROUP BY form, row_id, question, category, question_weight, category_weight, rule_kind
