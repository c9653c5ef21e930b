WITH members AS (SELECT *, [form, project, phase_pl] AS peers FROM {{respondents}})
SELECT * FROM {{with_benchmarks}}
