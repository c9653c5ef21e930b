"""Schemas of the two interview forms.

Export columns are cast to these types by name, so a column's type is never inferred from
the values in a particular file.
"""

from __future__ import annotations

SHED_SIZE_PATTERN = r"shed_size_[0-9]+"
DECLARED_SHEDS = 6


def _columns_of_type(sql_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), sql_type)


SHED_SIZE_COLUMNS = tuple(
    f"shed_size_{number}" for number in range(1, DECLARED_SHEDS + 1)
)
PLACE_COLUMNS = ("admin1_final", "admin2_final", "admin3_final", "admin4_final")
RATING_COLUMNS = (
    "rate_resp_ee",
    "rate_resp_o",
    "rate_resp_p",
    "rate_resp_oh",
    "rate_resp_a",
    "rate_resp_k",
    "enum_info",
    "enum_respanswer",
    "enum_rightresp",
)
APP_COLUMNS = (
    "app_acct",
    "app_tracing",
    "app_inv",
    "app_cpayment",
    "app_fpayment",
    "app_gps",
    "app_onlineaccess",
    "app_ict_s",
    "app_ict_c",
)
TRUCK_COUNT_COLUMNS = (
    "trucksize_s",
    "trucksize_m",
    "trucksize_l",
    "trucksize_vl",
    "trucksize_97",
)
YEARLY_OUTCOME_COLUMNS = (
    "ofp_profit_loss_nearestyear",
    "ofp_profit_loss_middleyear",
    "ofp_profit_loss_furthestyear",
)

# Added when an interview version is ingested; not present in exports.
INGESTION_COLUMNS = {"row_id": "bigint", "received_at": "timestamp_ntz"}

# Answer columns that may be missing from an export.
OPTIONAL_COLUMNS = ("pts_ledger", "rm_insurance", *SHED_SIZE_COLUMNS)

_METADATA = {
    **_columns_of_type(
        "string", "submission_key project client_pl phase_pl enumerator"
    ),
    "consent": "int",
    **_columns_of_type("string", "submissiondate starttime endtime duration_min"),
    "duration": "bigint",
    **_columns_of_type("string", "deviceid subscriberid simid devicephonenum"),
    **_columns_of_type(
        "double",
        "location_latitude location_longitude location_altitude location_accuracy",
    ),
    **_columns_of_type(
        "string",
        """
        resp_name_pl resp_sex_pl resp_mobilenum_pl resp_mobilenum_2_pl resp_label_pl
        businessname_pl country_pl countrycurrency_pl admin1_pl admin1_label_pl admin1_text
        admin1_final admin2_pl admin2_label_pl admin2_text admin2_final admin3_pl
        admin3_label_pl admin3_text admin3_final admin4_pl admin4_label_pl admin4_text
        admin4_final assessor_pl assessor_email_pl assessor_mobilenum_pl programme_pl
        projectdescription_pl a2f_pl currentyear primary_resp_listed primary_resp_confirm
        primary_resp_correct1 primary_resp_correct2 primary_resp_name_final businessname_final
        pub_to_users rate_resp_ee rate_resp_o rate_resp_p rate_resp_oh rate_resp_a rate_resp_k
        enum_info enum_respanswer enum_rightresp open_notes instanceid instancename
        formdef_version
        """,
    ),
}

_ANSWERS = {
    **_columns_of_type(
        "int",
        """
        pts_records_reg pts_records_tax pts_records_bank pts_records_contract_supplier
        pts_records_contract_buyer pts_records_prod_license pts_records_sale_invoice
        pts_records_purch_invoice pts_records_bills pts_bk pts_bk_how pts_ledger
        pts_ledger_update pts_inventory pts_ledger_cash pts_ledger_sales pts_ledger_expense
        pts_ledger_asset pts_ledger_inv pts_fs_cash pts_fs_pl pts_fs_bs pts_fs_audit app_acct
        app_tracing app_inv app_cpayment app_fpayment app_gps app_onlineaccess app_ict_s
        app_ict_c app97 pp_goals pp_ap pp_written pp_ap_budget rm_insurance rm_locked
        rm_security rm_safe rm_budget rm_inventory rm_cash rm_reserves rm_succession
        rm_writtencash rm_writteninvent rm_storage rm_v_insurance rm_h_insurance rm_p_insurance
        rm_l_insurance rm_97_insurance ee_reg ee_training ee_group ee_otherbusiness
        ofp_income_margins_prod ofp_income_margins_inputs ofp_income_salary ofp_income_97
        ofp_acct ofp_bankacct ofp_bankacct_years ofp_borrowed ofp_borrowed_issues
        ofp_borrowed_lender ofp_profit_loss_nearestyear ofp_profit_loss_middleyear
        ofp_profit_loss_furthestyear ofp_valuenearestyear_refused ofp_profit_nearestyear_refused
        ofp_loss_nearestyear_refused land_comm_know land_comm_um land_ag_know land_ag_um
        ofp_asset_shed ofp_asset_shed_size_know ofp_asset_shed_um ofp_asset_truck shed_num_count
        trucksize_s trucksize_m trucksize_l trucksize_vl trucksize_97
        """,
    ),
    "ofp_current_fin": "string",
    **_columns_of_type(
        "double",
        """
        ofp_valuenearestyear ofp_valuemiddleyear ofp_valuefurthestyear ofp_profit_nearestyear
        ofp_profitmiddleyear ofp_profitfurthestyear ofp_loss_nearestyear ofp_loss_middleyear
        ofp_loss_furthestyear ofp_cash_amnt ofp_monthlyexp land_comm_size land_ag_size
        shed_size_1 shed_size_2 shed_size_3 shed_size_4 shed_size_5 shed_size_6
        """,
    ),
}

FARMER_METADATA = {
    "mfid_key": "string",
    **_METADATA,
    **_columns_of_type(
        "string",
        "gender literacy literacy_primaryyears primary_resp_phone businessname",
    ),
}

FARMER_ANSWERS = {
    **_ANSWERS,
    **_columns_of_type(
        "int",
        """
        cms_network cms_marketprod cms_sellinput cms_offer_credit cms_loyals cms_loyals_women
        cms_loyals_men cms_loyalp cms_loyalp_women cms_loyalp_men cms_credit_1 cms_credit_2
        cms_credit_97 cms_inputcredit_1 cms_inputcredit_2 cms_manager cms_manager_men
        cms_manager_women cms_empl_men cms_empl_women cms_empl_unpaid_men cms_empl_unpaid_women
        pts_records_support pts_records_network_reg pts_fs_prep pts_ledger_bus_ledger
        pts_ledger_credit_ledger app_none rm_none ofp_income_trainingfees ofp_income_govt
        """,
    ),
    "cms_credit97": "string",
}

RETAILER_METADATA = {
    "rtid_key": "string",
    **_METADATA,
    **_columns_of_type(
        "string",
        """
        resp_position_pl usd_exchange_rate_pl proprietor_name_pl proprietor_sex_pl
        proprietor_mobilenum_pl primary_resp_gender_final primary_resp_position_final
        primary_resp_phone_final primary_resp_literacy primary_resp_literacy_primaryyears
        businessyears businessyears_location
        """,
    ),
}

RETAILER_ANSWERS = {
    **_ANSWERS,
    **_columns_of_type(
        "int",
        """
        cs_customer cs_loyal cs_loyal_women cs_offer_credit cs_manager cs_manager_men
        cs_manager_women cs_empl_men cs_empl_women cs_empl_unpaid_men cs_empl_unpaid_women
        pts_ledger_credit pts_ledger_payable ofp_income_custom_fees ofp_income_interest
        """,
    ),
}
