"""Default scorecards, used when a run is not given a scorecard table.

Order matters: questions are summed, and financing codes are matched, in the order listed.
"""

from __future__ import annotations

from collections.abc import Mapping

from fieldgrade.scorecard import Category, QuestionKind, Question, Rule, Scorecard

_CATEGORY_WEIGHT = 0.2

# Points per checklist item.
_LEDGER_POINTS = {"cash": 20, "sales": 15, "expense": 15, "asset": 10, "inv": 10}
_STATEMENT_POINTS = {"cash": 25, "pl": 50, "bs": 25}
_APP_POINTS = {
    "_acct": 5,
    "_tracing": 5,
    "_inv": 20,
    "_cpayment": 5,
    "_fpayment": 20,
    "_gps": 5,
    "_onlineaccess": 10,
    "_ict_s": 15,
    "_ict_c": 15,
    "97": 0,
}
_INSURANCE_POINTS = {
    "v_insurance": 0,
    "h_insurance": 0,
    "p_insurance": 0,
    "l_insurance": 0,
    "storage": 0,
    "97_insurance": 0,
}
_FARMER_RECORD_POINTS = {
    "reg": 5,
    "support": 0,
    "tax": 15,
    "bank": 5,
    "contract_supplier": 10,
    "network_reg": 17.5,
    "contract_buyer": 10,
    "prod_license": 0,
    "sale_invoice": 12.5,
    "purch_invoice": 12.5,
    "bills": 12.5,
}
_FARMER_LEDGER_POINTS = {**_LEDGER_POINTS, "bus_ledger": 15, "credit_ledger": 15}
_FARMER_APP_POINTS = {**_APP_POINTS, "_none": 0}
_FARMER_RISK_POINTS = {
    "locked": 10,
    "security": 5,
    "safe": 5,
    "budget": 10,
    "inventory": 17.5,
    "cash": 17.5,
    "reserves": 15,
    "succession": 20,
    "writtencash": 0,
    "writteninvent": 0,
    **_INSURANCE_POINTS,
    "none": 0,
}
_FARMER_INCOME_POINTS = {
    "margins_prod": 25,
    "margins_inputs": 25,
    "salary": 20,
    "trainingfees": 15,
    "govt": 15,
    "97": 0,
}
_RETAILER_RECORD_POINTS = {
    "reg": 10,
    "tax": 12.5,
    "bank": 5,
    "contract_supplier": 15,
    "contract_buyer": 2.5,
    "prod_license": 10,
    "sale_invoice": 15,
    "purch_invoice": 15,
    "bills": 15,
}
_RETAILER_LEDGER_POINTS = {**_LEDGER_POINTS, "credit": 15, "payable": 15}
_RETAILER_RISK_POINTS = {
    "locked": 5,
    "security": 5,
    "safe": 5,
    "reserves": 15,
    "succession": 15,
    "cash": 15,
    "inventory": 10,
    "budget": 10,
    "writtencash": 10,
    "writteninvent": 10,
    **_INSURANCE_POINTS,
}
_RETAILER_INCOME_POINTS = {
    "margins_prod": 5,
    "margins_inputs": 55,
    "salary": 25,
    "custom_fees": 5,
    "interest": 10,
    "97": 0,
}

# Points per answer code.
_BOOKKEEPING_METHOD_POINTS = {1: 25, 2: 100, 3: 50}
_LEDGER_UPDATE_POINTS = {1: 100, 2: 75, 3: 25}
_FARMER_STOCK_CHECK_POINTS = {1: 25, 2: 100, 3: 50, 4: 25}
_FARMER_FINANCING_POINTS = {2: 100, 3: 80, 5: 70, 6: 70}
_RETAILER_STOCK_CHECK_POINTS = {1: 25, 2: 100, 3: 100, 4: 50}
_RETAILER_FINANCING_POINTS = {2: 100, 5: 90, 3: 80, 6: 70}


def _yes_no_question(
    name: str, weight: float, column: str = "", follows: str | None = None
) -> Question:
    return Question(
        name,
        weight,
        QuestionKind.CHOICE,
        (Rule(column or name, code=1, zero_if=follows),),
    )


def _coded_question(
    name: str,
    weight: float,
    points_by_code: Mapping[int, float],
    column: str = "",
    kind: QuestionKind = QuestionKind.CHOICE,
) -> Question:
    rules = tuple(
        Rule(column or name, points, code) for code, points in points_by_code.items()
    )
    return Question(name, weight, kind, rules)


def _checklist_question(
    name: str,
    weight: float,
    prefix: str,
    points_by_item: Mapping[str, float],
    blank_is_no: bool = False,
) -> Question:
    """Build a checklist question. ``blank_is_no`` zero-fills all items except "none of these"."""
    rules = tuple(
        Rule(prefix + item, points, fill_zero=blank_is_no and not item.endswith("none"))
        for item, points in points_by_item.items()
    )
    return Question(name, weight, QuestionKind.CHECKLIST, rules)


def _presence_question(name: str, weight: float) -> Question:
    return Question(name, weight, QuestionKind.PRESENT, (Rule(name),))


def _build_scorecard(**questions: list[Question]) -> Scorecard:
    return Scorecard(
        tuple(Category(n, _CATEGORY_WEIGHT, tuple(q)) for n, q in questions.items())
    )


_FARMER_LOYALTY_RULES = (
    Rule("cms_loyals", applies_if="cms_marketprod"),
    Rule("cms_loyalp", applies_if="cms_sellinput"),
)

FARMER_SCORECARD = _build_scorecard(
    cs=[
        Question(
            "cms_loyal_network",
            0.75,
            QuestionKind.SHARE,
            _FARMER_LOYALTY_RULES,
            base="cms_network",
        ),
        _yes_no_question("cms_offer_credit", 0.25),
    ],
    pts=[
        _checklist_question("pts_records", 0.2, "pts_records_", _FARMER_RECORD_POINTS),
        _yes_no_question("pts_bk", 0.2),
        _coded_question("pts_bk_how", 0.025, _BOOKKEEPING_METHOD_POINTS),
        _checklist_question(
            "pts_ledger", 0.3, "pts_ledger_", _FARMER_LEDGER_POINTS, blank_is_no=True
        ),
        _checklist_question("pts_fs", 0.125, "pts_fs_", _STATEMENT_POINTS),
        _checklist_question(
            "pts_tdiapps", 0.15, "app", _FARMER_APP_POINTS, blank_is_no=True
        ),
    ],
    pp=[
        _yes_no_question("pp_goals", 0.25),
        _yes_no_question("pp_ap", 0.25),
        _yes_no_question("pp_written", 0.25),
        _yes_no_question("pp_ap_budget", 0.25),
    ],
    rm=[
        _coded_question(
            "rm_ledger_update", 0.2, _LEDGER_UPDATE_POINTS, "pts_ledger_update"
        ),
        _checklist_question("rm", 0.3, "rm_", _FARMER_RISK_POINTS, blank_is_no=True),
        _yes_no_question("rm_reg", 0.15, "ee_reg"),
        _yes_no_question("rm_training", 0.025, "ee_training"),
        _yes_no_question("rm_group", 0.025, "ee_group"),
        _yes_no_question("rm_otherbusiness", 0.1, "ee_otherbusiness"),
        _coded_question(
            "rm_inventory", 0.2, _FARMER_STOCK_CHECK_POINTS, "pts_inventory"
        ),
    ],
    ofp=[
        _yes_no_question("ofp_acct", 0.2),
        _yes_no_question("ofp_borrowed", 0.2),
        _presence_question("ofp_profit_nearestyear", 0.1),
        _coded_question(
            "ofp_current_fin",
            0.2,
            _FARMER_FINANCING_POINTS,
            kind=QuestionKind.FIRST_MATCH,
        ),
        _yes_no_question("ofp_bankacct", 0.1),
        _checklist_question("ofp_income", 0.2, "ofp_income_", _FARMER_INCOME_POINTS),
    ],
)

RETAILER_SCORECARD = _build_scorecard(
    cs=[
        Question(
            "cs_loyal_customer",
            0.6,
            QuestionKind.SHARE,
            (Rule("cs_loyal"),),
            base="cs_customer",
        ),
        _yes_no_question("cs_offer_credit", 0.4),
    ],
    pts=[
        _checklist_question(
            "pts_records", 0.15, "pts_records_", _RETAILER_RECORD_POINTS
        ),
        _yes_no_question("pts_bk", 0.1),
        _coded_question("pts_bk_how", 0.05, _BOOKKEEPING_METHOD_POINTS),
        _checklist_question(
            "pts_ledger", 0.3, "pts_ledger_", _RETAILER_LEDGER_POINTS, blank_is_no=True
        ),
        _yes_no_question("pts_fs_audit", 0.1),
        _checklist_question("pts_fs", 0.15, "pts_fs_", _STATEMENT_POINTS),
        _checklist_question("pts_tdiapps", 0.15, "app", _APP_POINTS, blank_is_no=True),
    ],
    pp=[
        _yes_no_question("pp_goals", 0.25),
        _yes_no_question("pp_ap", 0.25, follows="pp_goals"),
        _yes_no_question("pp_written", 0.25, follows="pp_goals"),
        _yes_no_question("pp_ap_budget", 0.25),
    ],
    rm=[
        _coded_question(
            "rmee_ledger_update", 0.2, _LEDGER_UPDATE_POINTS, "pts_ledger_update"
        ),
        _checklist_question(
            "rmee", 0.35, "rm_", _RETAILER_RISK_POINTS, blank_is_no=True
        ),
        _yes_no_question("rmee_reg", 0.1, "ee_reg"),
        _yes_no_question("rmee_training", 0.05, "ee_training"),
        _yes_no_question("rmee_group", 0.05, "ee_group"),
        _yes_no_question("rmee_otherbusiness", 0.05, "ee_otherbusiness"),
        _coded_question(
            "rmee_inventory", 0.2, _RETAILER_STOCK_CHECK_POINTS, "pts_inventory"
        ),
    ],
    ofp=[
        _yes_no_question("ofp_acct", 0.15),
        _yes_no_question("ofp_borrowed", 0.25),
        _presence_question("ofp_profit_nearestyear", 0.15),
        _coded_question(
            "ofp_current_fin",
            0.15,
            _RETAILER_FINANCING_POINTS,
            kind=QuestionKind.FIRST_MATCH,
        ),
        _yes_no_question("ofp_bankacct", 0.15),
        _checklist_question("ofp_income", 0.15, "ofp_income_", _RETAILER_INCOME_POINTS),
    ],
)

SCORECARDS = {"farmer": FARMER_SCORECARD, "retailer": RETAILER_SCORECARD}
