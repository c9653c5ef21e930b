"""Test estimates and models with no SQL equivalent, using brute force or holdout accuracy."""

import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from fieldgrade.analysis import estimates, progress
from fieldgrade.forms import FARMER, MONEY_SERIES
from fieldgrade.models import loans, sales
from fieldgrade.models.segments import fit_segments
from fieldgrade.presets import FARMER_SCORECARD
from fieldgrade.queries import benchmarks, predictions, sql
from fieldgrade.scorecard import CATEGORY_COLUMNS
from tests.comparing import data_folder, run_sql
from tests.samples import START, collect_by_key, submissions, table

SCORE_COLUMNS = list(CATEGORY_COLUMNS)


@pytest.fixture(scope="module")
def forms_of(spark):
    """Return a function that joins model output to interview inputs and scores, split by form."""
    data_dir = data_folder("sf0.01")
    respondents_pdf = run_sql(
        sql.load_statement("current_respondents"), data_dir
    ).to_pandas()

    def get_results_by_form(query):
        result_pdf = query(spark, data_dir).toPandas()
        joined_pdf = result_pdf.merge(
            respondents_pdf,
            on=["form", "row_id"],
            suffixes=("", "_sql"),
            validate="1:1",
        )
        assert len(joined_pdf) == len(result_pdf) == len(respondents_pdf)
        return [pdf for _, pdf in joined_pdf.groupby("form")]

    return get_results_by_form


def rake_row_by_row(rows):
    def get_categories(row):
        return (row[2] or "").strip().lower() == "female", (
            None if row[3] is None else row[3] >= 100
        )

    baseline, endline = (
        [r for r in rows if r[1] == phase] for phase in ("Baseline", "Endline")
    )
    weights = np.ones(len(endline))
    for margin in [0, 1] * 20:
        for category in {get_categories(row)[margin] for row in endline}:
            in_category = np.array(
                [get_categories(row)[margin] == category for row in endline]
            )
            if weights[in_category].sum() > 0:
                target = sum(
                    get_categories(row)[margin] == category for row in baseline
                )
                weights[in_category] *= target / weights[in_category].sum()
    baseline_scores, endline_scores = (
        [row[4] for row in phase] for phase in (baseline, endline)
    )
    unweighted_stats = (
        len(baseline_scores),
        len(endline_scores),
        np.mean(baseline_scores),
        np.mean(endline_scores),
    )
    if not weights.any():
        return *unweighted_stats, None, None
    return (
        *unweighted_stats,
        np.average(endline_scores, weights=weights),
        weights.sum() ** 2 / (weights**2).sum(),
    )


def test_cell_level_raking_matches_row_level_raking(spark):
    rng = random.Random(10)
    rows = [
        (
            project,
            phase,
            rng.choice(["Female", " fEMALE ", "Male", None]),
            rng.choice([0, 99, 100, None]),
            rng.randrange(1000) / 10,
        )
        for project, size in [(None, 60), *((f"p{n}", n) for n in range(1, 9))]
        for phase in ("Baseline", "Endline", "Midline") * size
    ]
    rows += [
        ("disjoint", "Baseline", "Female", 5, 10.0),
        ("disjoint", "Endline", "Male", 5, 20.0),
    ]
    schema = "project string, phase_pl string, resp_sex_pl string, heads int, total_sc_final double"
    df = table(spark, schema, [*rows, ("unfinished", "Baseline", "Male", 5, 10.0)])

    raked_by_project = collect_by_key(
        progress.raked_endline(df.withColumn("form", lit("farmer"))), "project"
    )
    assert set(raked_by_project) == {row[0] for row in rows}
    for project, actual in raked_by_project.items():
        assert actual[2:] == pytest.approx(
            rake_row_by_row([r for r in rows if r[0] == project])
        )


def test_every_project_with_both_phases_is_raked(spark, awkward_tables):
    columns = "form, project, phase_pl, resp_sex_pl, heads, total_sc_final"
    respondents = run_sql(
        f"SELECT {columns} FROM ({sql.load_statement('respondents')})", awkward_tables
    )
    rows_by_project = defaultdict(list)
    for form, *row in map(dict.values, respondents.to_pylist()):
        rows_by_project[form, row[0]].append(row)
    expected = {
        project: pytest.approx(rake_row_by_row(rows))
        for project, rows in rows_by_project.items()
        if {"Baseline", "Endline"} <= {row[1] for row in rows}
    }
    actual = benchmarks.raked_endline_scores(spark, awkward_tables).collect()
    assert actual and {row[:2]: row[2:] for row in actual} == expected


def test_money_quartiles_are_within_rank_tolerance_for_every_cohort(
    spark, awkward_tables
):
    values_by_group = defaultdict(list)
    for row in run_sql(sql.load_statement("consenting"), awkward_tables).to_pylist():
        for series in MONEY_SERIES:
            if row[series.nearest] and row["heads"]:
                group = row["form"], row["project"], row["phase_pl"], series.measure
                values_by_group[group].append(row[series.nearest] / row["heads"])
    actual = benchmarks.approx_money_quartiles(spark, awkward_tables).collect()
    assert {row[:4]: row[4] for row in actual} == {
        group: len(v) for group, v in values_by_group.items()
    }
    for row in actual:
        sorted_values = sorted(values_by_group[row[:4]])
        for fraction, quartile in zip((0.25, 0.5, 0.75), row[5:]):
            min_rank, max_rank = (
                (fraction + tolerance) * len(sorted_values)
                for tolerance in (-0.005, 0.005)
            )
            allowed_values = sorted_values[
                max(math.floor(min_rank) - 1, 0) : math.ceil(max_rank) + 1
            ]
            assert allowed_values[0] <= quartile <= allowed_values[-1]


def test_approximate_quartile_rank_error_is_within_half_a_percent(spark):
    count, (sales_col, profit_col, loss_col) = 60_000, (
        series.nearest for series in MONEY_SERIES
    )
    df = spark.range(count + 1, numPartitions=7).selectExpr(
        "'farmer' AS form",
        "string(null) AS project",
        "'Baseline' AS phase_pl",
        "2 AS heads",
        f"double(2 * id * id) AS {sales_col}",
        f"if(id = 5, -8.0D, null) AS {profit_col}",
        f"0.0D AS {loss_col}",
    )
    actual = collect_by_key(estimates.money_quartiles(df), "measure")
    assert set(actual) == {"sales", "profit"} and actual["profit"][-4:] == (
        1,
        -4,
        -4,
        -4,
    )
    assert actual["sales"].value_count == count
    ranks = [math.sqrt(value) / count for value in actual["sales"][-3:]]
    assert ranks == pytest.approx([0.25, 0.5, 0.75], abs=0.005)


def test_reach_counts_distinct_respondents(spark):
    df = spark.range(120_000).select(
        lit("farmer").alias("form"),
        when(col("id") % 7 > 0, "Client").alias("client_pl"),
        lit(START).alias("received_at"),
        (col("id") % 50_000).cast("string").alias("respondent_key"),
    )
    grand_total = estimates.respondent_reach(df).where("grain = 'all'").first()
    assert grand_total[-2:] == (120_000, pytest.approx(50_000, rel=0.05))


def test_approximate_reach_is_within_tolerance_at_every_grain(spark, awkward_tables):
    exact_counts = run_sql(
        f"""SELECT ['client_year', 'client', 'year', 'all'][1 + grouping(client_pl, received_year)],
                form, client_pl, received_year, count(*), count(DISTINCT respondent_key)
            FROM (SELECT *, year(received_at) AS received_year FROM ({sql.load_statement("consenting")}))
            WHERE respondent_key IS NOT NULL GROUP BY form, CUBE (client_pl, received_year)""",
        awkward_tables,
    )
    expected = {
        tuple(group): count
        for *group, count in map(dict.values, exact_counts.to_pylist())
    }
    actual = benchmarks.approx_respondent_reach(spark, awkward_tables).collect()
    assert {row[:-1]: row[-1] for row in actual} == pytest.approx(
        expected, rel=0.05, abs=2
    )


def test_segments_converge_with_inertia_no_worse_than_score_quartiles(forms_of, shared):
    form_results = forms_of(predictions.maturity_segments)
    profiles = pd.read_parquet(next(shared.glob("segment-profiles-*"))).sort_values(
        "segment"
    )
    for pdf in form_results:
        centroids = pdf.groupby("segment")[[*SCORE_COLUMNS, "total_sc"]].mean()
        form_profiles = profiles[profiles.form == pdf.form.iloc[0]]
        assert form_profiles[SCORE_COLUMNS].values == pytest.approx(
            centroids[SCORE_COLUMNS].values
        )
        assert (
            list(centroids.index) == [1, 2, 3, 4]
            and centroids.total_sc.is_monotonic_increasing
        )
        distances = np.linalg.norm(
            pdf[SCORE_COLUMNS].values[:, None] - centroids[SCORE_COLUMNS].values, axis=2
        )
        assigned_distances = distances[np.arange(len(pdf)), pdf.segment - 1]
        assert pdf.centre_distance.values == pytest.approx(assigned_distances)
        assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95

        sorted_scores = pdf.sort_values(["total_sc", "row_id"])[SCORE_COLUMNS].values
        assert (assigned_distances**2).sum() <= sum(
            ((bucket - bucket.mean(0)) ** 2).sum()
            for bucket in np.array_split(sorted_scores, 4)
        )


@pytest.mark.parametrize("count", [0, 9])
def test_identical_points_share_one_segment(spark, count):
    score_ddl = ", ".join(f"{name} double" for name in [*SCORE_COLUMNS, "total_sc"])
    rows = [("farmer", n, 1.1, 2.0, 3.0, 4.0, 5.0, 15.1) for n in range(9)]
    assignments_df, profiles_df = fit_segments(
        table(spark, f"form string, row_id bigint, {score_ddl}", rows).limit(count)
    )
    assert (
        assignments_df.select("segment", "centre_distance").collect()
        == [(1, 0)] * count
    )
    assert sum(collect_by_key(profiles_df, "segment", "respondents").values()) == count


def roc_auc(y_true: pd.Series, y_score: pd.Series) -> float:
    positives = y_true.sum()
    rank_sum = y_score.rank()[y_true == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(y_true) - positives)
    )


def test_loan_model_is_calibrated_and_meets_reference_auc_on_holdout(forms_of):
    for pdf in forms_of(predictions.loan_access_model):
        assert pdf.probability.between(0, 1).all()
        assert (
            pdf.is_training
            == (pdf.ofp_borrowed.isin([0, 1]) & (pdf.phase_pl == "Baseline"))
        ).all()
        training = pdf[pdf.is_training]
        holdout = pdf[~pdf.is_training & pdf.borrowed.notna()]
        assert training.probability.mean() == pytest.approx(
            training.borrowed.mean(), abs=0.03
        )
        reference_auc = roc_auc(
            holdout.borrowed, holdout[SCORE_COLUMNS[:4]].sum(axis=1)
        )
        assert roc_auc(holdout.borrowed, holdout.probability) >= reference_auc - 0.01


@pytest.mark.parametrize("phase", ["Baseline", "Endline"])
def test_loan_model_avoids_target_leakage_and_handles_degenerate_training_data(
    spark, root, phase
):
    holdout = (
        {"phase_pl": None, "ofp_borrowed": answer} for answer in (0, 1, 99, None)
    )
    features_df = loans.with_predictors(
        submissions(spark, FARMER, {"phase_pl": phase}, *holdout), FARMER_SCORECARD
    )
    (probability,) = set(
        collect_by_key(
            loans.train_and_score(features_df, root), "row_id", "probability"
        ).values()
    )
    assert 0 < probability < 1


def test_sales_imputation_outperforms_per_currency_median(forms_of):
    for pdf in forms_of(predictions.sales_imputation):
        assert (np.isfinite(pdf.predicted_sales) & (pdf.predicted_sales > 0)).all()
        assert (
            pdf.filled_sales == pdf.reported_sales.fillna(pdf.predicted_sales)
        ).all()
        medians = (
            pdf[pdf.is_training].groupby("countrycurrency_pl").reported_sales.median()
        )
        holdout = pdf[~pdf.is_training].assign(
            typical=pdf.countrycurrency_pl.map(medians)
        )
        log_sales = np.log(
            holdout[["reported_sales", "predicted_sales", "typical"]].dropna()
        )
        log_mae = log_sales.sub(log_sales.reported_sales, axis=0).abs().mean()
        assert log_mae.predicted_sales <= 0.8 * log_mae.typical


def test_sales_model_trains_only_on_baseline_phase(spark):
    def make_business(currency, network_size, sales_amount, phase="Baseline"):
        return dict(
            countrycurrency_pl=currency,
            cms_network=network_size,
            ofp_valuenearestyear=sales_amount,
            phase_pl=phase,
        )

    holdout = [
        make_business("A", 50, 1e9, "Endline"),
        make_business(None, 50, 0.0),
        make_business("new", None, -1.0),
    ]
    training = [
        make_business(currency, n, n * rate)
        for currency, rate in [("A", 10.0), (None, 7e3)]
        for n in (5, 20, 300)
    ]
    for rows, expected in [
        (holdout + training, [500, 350_000]),
        (holdout, [1, 1]),
        (holdout + training[:1], [50, 50]),
    ]:
        imputed_df = sales.impute_sales(
            sales.with_predictors(submissions(spark, FARMER, *rows), FARMER)
        )
        predicted = collect_by_key(imputed_df, "row_id", "predicted_sales")
        assert [predicted[0], predicted[1]] == pytest.approx(expected, rel=0.01)
        assert 0 < predicted[2] < math.inf
