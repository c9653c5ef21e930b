from datetime import date

import pytest
from pyspark.sql.functions import lit
from fieldgrade.forms import FARMER, FARMER_BY_CLIENT, RETAILER
from fieldgrade.plans.assessment import full_report
from fieldgrade.presets import SCORECARDS
from fieldgrade.queries import sql
from fieldgrade.sources.codebooks import load_codebook
from tests.samples import CODEBOOK, collect_by_key, submissions, table

SALES = {
    "ofp_valuefurthestyear": 100.0,
    "ofp_valuemiddleyear": 150.0,
    "ofp_valuenearestyear": 120.0,
}
CASES = {
    "growing": {
        **SALES,
        "ofp_cash_amnt": 900.0,
        "ofp_monthlyexp": 400.0,
        "trucksize_s": 2,
    },
    "gap_year": {
        **SALES,
        "ofp_valuemiddleyear": 0.0,
        "ofp_valuenearestyear": 80.0,
        "ofp_monthlyexp": 0.0,
    },
    "no_books": {
        "pts_bk": 0,
        "ofp_profit_nearestyear": 0.0,
        "ofp_valuenearestyear_refused": 99,
    },
    "unsure": {
        "ee_reg": 99,
        "ofp_acct": 99,
        "ee_group": 99,
        "pp_goals": 0,
        "ofp_bankacct_years": 3,
    },
    "blank": dict.fromkeys(
        ["pts_bk_how", "pts_inventory", "pts_ledger_update", "app_acct"]
    ),
    "acres": {
        "land_ag_know": 1,
        "land_ag_size": 2.0,
        "land_ag_um": 4,
        "land_comm_know": 1,
    },
    "other_unit": {"land_ag_know": 1, "land_ag_size": 2.0, "land_ag_um": 97},
    "apart": {"project": " north", "client_pl": None, "ofp_asset_truck": 1},
    "refusal": {"consent": 0, "ofp_asset_truck": 1},
}


def collect_report(spark, form):
    df = submissions(
        spark,
        form,
        *({**overrides, "submission_key": name} for name, overrides in CASES.items())
    )
    df = df.withColumn("extra.note", lit(None).cast("string"))
    report_df = full_report(
        df, form, SCORECARDS[form.name], CODEBOOK, date(2025, 1, 15)
    )
    return collect_by_key(report_df, "submission_key")


@pytest.fixture(scope="module")
def farmer(spark):
    return collect_report(spark, FARMER)


@pytest.fixture(scope="module")
def retailer(spark):
    return collect_report(spark, RETAILER)


def test_report_keeps_all_consenting_rows_and_input_columns(farmer):
    assert set(farmer) == set(CASES) - {"refusal"}
    assert set(FARMER.columns) < set(farmer["blank"].asDict())
    assert farmer["blank"]["extra.note"] == "N/A"


def test_trends_skip_years_with_zero_sales(farmer):
    growing = farmer["growing"]
    gap_year = farmer["gap_year"]
    assert (growing.sales_trend_avg, growing.sales_trend_desc) == (0.167, "Increase")
    assert (gap_year.sales_trend_avg, gap_year.sales_data_years) == (-0.2, 2)
    assert gap_year.ofp_valuemiddleyear is None
    assert farmer["no_books"].sales_trend_desc == "Refused to answer"


def test_retailer_report_includes_sales_and_cohort_profit_trends(retailer):
    assert retailer["growing"].sales_trend_desc == "Increase"
    assert retailer["blank"].sales_trend_desc == "Insufficient financial data"
    assert (
        retailer["growing"].total_profit_trend_desc
        == "Insufficient sales financial data"
    )


def test_cohort_indicators_combine_row_values_with_cohort_sums(farmer):
    assert farmer["growing"].total_sales_trend_avg == round(
        (0.2 - 0.2 + 0.5 - 0.2) / 3, 3
    )
    assert farmer["growing"].sales_avg == round(120 / 700, 1)


def test_zero_profit_is_scored_before_being_set_to_null(farmer):
    assert farmer["no_books"].ofp_profit_nearestyear_sc == 100
    assert farmer["no_books"].ofp_profit_nearestyear is None


def test_missing_cash_reserve_is_shown_as_zero_but_not_benchmarked(farmer, retailer):
    assert (
        farmer["gap_year"].monthscashreserve,
        farmer["gap_year"].monthscashreserve_avg,
    ) == (0, 2.2)
    assert (
        farmer["apart"].monthscashreserve_avg,
        retailer["apart"].monthscashreserve_avg,
    ) == (None, 0)


def test_capped_score_keeps_band_of_uncapped_total(farmer):
    row = farmer["no_books"]
    assert (row.total_sc_categ, row.score_third) == ("Yellow", "Top 1/3")
    assert row.cc_bk.endswith("cannot score above 66 because does not do bookkeeping")


def test_dont_know_gate_answer_is_na_and_does_not_cap_score(farmer):
    assert (farmer["unsure"].cc_reg, farmer["unsure"].total_sc_categ) == (
        "N/A",
        "Green",
    )


def test_skip_logic_applies_only_to_retailers_and_excludes_budget(farmer, retailer):
    planning_answers = [
        (r.pp_ap, r.pp_written, r.pp_ap_budget)
        for r in (farmer["unsure"], retailer["unsure"])
    ]
    assert planning_answers == [(1, 1, 1), (0, 0, 1)]


def test_labels_are_applied_before_filling_nulls_with_sentinel(farmer, retailer):
    row = farmer["blank"]
    assert (row.pts_bk_how, row.pts_bk_how_label) == (10000, None)
    assert (row.pts_inventory_label, row.pts_ledger_update_yesno) == ("No stock", "N/A")
    assert (row.land_ag_um, row.land_ag_um_label, row.app_acct) == (None, "N/A", 0)
    assert retailer["blank"].pts_bk_how is None
    assert not {"ofp_current_fin_label", "absent_label"} & set(row.asDict())


def test_dont_know_label_depends_on_form_and_variable(farmer, retailer):
    assert (
        farmer["unsure"].ofp_acct_label
        == retailer["unsure"].ee_group_label
        == "I don't know"
    )
    assert retailer["unsure"].ofp_acct_label == "Do not know"


def test_areas_are_shown_only_where_known(farmer, retailer):
    assert (farmer["acres"].total_land_ag, retailer["acres"].total_land_ag) == (
        "8094.0",
        "8093.72",
    )
    assert (
        farmer["other_unit"].total_land_ag,
        retailer["other_unit"].total_land_ag,
    ) == ("2.0", "")
    assert farmer["acres"].total_land_comm == farmer["acres"].total_warehouses == ""


def test_null_strings_are_filled_for_display(farmer):
    row = farmer["blank"]
    assert (row.businessname_final, row.location_combine) == ("", ", ")
    assert row.startdate == row.open_notes == row.sales_per_nfarmer == "N/A"
    assert (row.cms_manager_condition_label, row.cms_empl_condition_label) == (
        "Not available",
        "",
    )
    assert farmer["unsure"].bankyear == 2022


def test_name_normalisation_does_not_merge_cohorts(farmer):
    row = farmer["apart"]
    assert (row.project, row.project_tidy) == (" north", "North")
    assert (row.total_sc_min, row.total_sc_variance, row.sales_per_nfarmer_avg) == (
        100,
        0,
        0,
    )


def test_by_client_report_uses_form_specific_formatting(spark, farmer):
    by_client = collect_report(spark, FARMER_BY_CLIENT)
    row = by_client["growing"]
    assert (row.trucksize_s_label, farmer["growing"].trucksize_s_label) == ("2", "2.0")
    assert (row.total_truck_label, by_client["apart"].total_truck_label) == (
        "No",
        "Yes",
    )
    assert (row.ofp_borrowed_lender, by_client["apart"].client_pl) == (None, None)
    assert "ofp_borrowed_lender_label" in set(farmer["growing"].asDict()) - set(
        row.asDict()
    )


def test_conflicting_codes_are_reported_and_left_unlabelled(spark, caplog):
    codebook_df = table(
        spark,
        "original_name string, choice_labels string, value string, Label string",
        [
            ("q", "list", "1", "One"),
            ("q", "list", "1", "One"),
            ("q", None, "2", "Two"),
            ("q", None, "2", "2"),
        ],
    )
    codebook = load_codebook(codebook_df, FARMER)
    assert (codebook.labels, codebook.conflicts) == ({"q": {1.0: "One"}}, (("q", 2.0),))
    assert "conflicting labels" in caplog.text
