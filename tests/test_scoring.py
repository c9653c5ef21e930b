from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from fieldgrade.forms import FARMER, FORMS
from fieldgrade.operators.benchmarks import total_benchmarks
from fieldgrade.operators.cleaning import drop_refusals, select_cohort
from fieldgrade.operators.scoring import compute_scores
from fieldgrade.plans.portfolio import Portfolio
from fieldgrade.presets import FARMER_SCORECARD, SCORECARDS
from fieldgrade.scorecard import QuestionKind, Question, Rule
from tests.comparing import data_folder
from tests.samples import collect_by_key, submissions

UNANSWERED = {
    name: None for scorecard in SCORECARDS.values() for name in scorecard.columns
}

# Each case: overrides to a perfect-score submission, then farmer and retailer (total, final) scores.
HAND_CALCULATED_CASES = [
    ({}, (100, 100), (100, 100)),
    ({"pts_bk": 0}, (96, 66), (98, 66)),
    ({"ee_reg": None}, (97, 97), (98, 98)),
    (UNANSWERED, (4, 4), (3, 3)),
    ({"rm_none": None}, (94, 94), (100, 100)),
    ({"ofp_current_fin": "3 5"}, (99.2, 99.2), (99.7, 99.7)),
    ({"pp_goals": 0}, (95, 95), (85, 85)),
    ({"cms_loyals": 30, "cms_loyalp": 50, "cs_loyal": 40}, (91, 91), (92.8, 92.8)),
]


def score_hand_calculated_cases(spark, form):
    df = submissions(
        spark, form, *(overrides for overrides, *_ in HAND_CALCULATED_CASES)
    )
    return compute_scores(df, SCORECARDS[form.name])


@pytest.mark.parametrize("form", FORMS, ids=repr)
def test_scores_match_hand_calculated_values(spark, form):
    scores_df = (
        score_hand_calculated_cases(spark, form)
        .sort("row_id")
        .select("total_sc", "total_sc_final")
    )
    assert scores_df.collect() == [
        case[1 + FORMS.index(form)] for case in HAND_CALCULATED_CASES
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_benchmarks_match_hand_calculated_values(spark, partitions):
    benchmarks_df = total_benchmarks(
        score_hand_calculated_cases(spark, FARMER).repartition(partitions), ["project"]
    )
    assert benchmarks_df.first().asDict() == {
        "project": "North",
        "respondents": 8,
        "total_sc_avg": 85,
        "total_sc_min": 4,
        "total_sc_max": 100,
        "total_sc_median": 96,
        "total_sc_variance": 1067,
        "total_sc_final_topq": 97.6,
    }


def test_loyalty_score_includes_only_applicable_activities(spark):
    df = submissions(
        spark,
        FARMER,
        {"cms_sellinput": 0, "cms_loyals": 30, "cms_loyalp": None},
        {"cms_marketprod": None, "cms_sellinput": 99, "cms_network": None},
        {"cms_loyalp": None},
        {"cms_network": 0},
        {"cms_network": 1, "cms_loyals": 2**31 - 1, "cms_loyalp": 2**31 - 1},
    )
    scores_by_id = collect_by_key(compute_scores(df, FARMER_SCORECARD), "row_id")
    assert [scores_by_id[n].cms_loyal_network_sc for n in range(5)] == [
        30,
        0,
        None,
        None,
        (2**31 - 1) * 100,
    ]
    assert scores_by_id[3].total_sc == 85


def test_precomputed_question_reads_points_from_column(spark):
    custom_question = replace(
        FARMER_SCORECARD.question("pp_ap"),
        kind=QuestionKind.PRECOMPUTED,
        rules=(Rule("mine"),),
    )
    df = submissions(spark, FARMER, {}).withColumn("mine", lit(40))
    assert (
        compute_scores(df, FARMER_SCORECARD.with_question(custom_question))
        .first()
        .total_sc
        == 97
    )


def test_presets_and_schemas_match_sample_tables(spark):
    portfolio = Portfolio(spark, data_folder("sf0.001"))
    assert portfolio.scorecards == SCORECARDS
    for form in FORMS:
        assert dict(portfolio.submissions(form).dtypes) == form.columns


@pytest.mark.parametrize("scorecard", SCORECARDS.values(), ids=SCORECARDS)
def test_weights_sum_to_one_and_checklist_points_sum_to_100(scorecard):
    assert sum(category.weight for category in scorecard.categories) == pytest.approx(1)
    for category in scorecard.categories:
        assert sum(question.weight for question in category.questions) == pytest.approx(
            1
        )
    for question in scorecard.questions:
        if question.kind is QuestionKind.CHECKLIST:
            assert sum(rule.points for rule in question.rules) == 100


def test_invalid_questions_are_rejected():
    with pytest.raises(ValueError, match="base column"):
        Question("share", 1.0, QuestionKind.SHARE, (Rule("a"),))
    with pytest.raises(ValueError, match="same answer"):
        Question(
            "choice", 1.0, QuestionKind.CHOICE, (Rule("a", code=1), Rule("b", code=2))
        )


def test_drop_refusals_removes_only_explicit_non_consent(spark):
    df = submissions(
        spark, FARMER, *({"consent": answer} for answer in (1, 0, None, 99))
    )
    assert set(collect_by_key(drop_refusals(df), "consent")) == {1, None, 99}


def test_select_cohort_uses_exact_null_safe_match(spark):
    df = submissions(
        spark, FARMER, *({"project": p} for p in ("North", "north", "North ", None))
    )
    assert list(
        collect_by_key(
            select_cohort(df, {"project": "North", "phase_pl": "Baseline"}), "row_id"
        )
    ) == [0]
    assert list(collect_by_key(select_cohort(df, {"project": None}), "row_id")) == [3]
