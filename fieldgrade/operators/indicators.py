"""Business indicators reported with the score: loyalty, financials, assets, staff and practices.

Each is a derivation from raw answers, to be applied with :func:`~.reshape.apply_derivations`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import count, takewhile

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, rint, struct, when

from fieldgrade import schemas
from fieldgrade.forms import MONEY_SERIES, SALES, Form, Series
from fieldgrade.functions import labels
from fieldgrade.functions.areas import convert_area, sum_repeat
from fieldgrade.functions.numbers import (
    sum_columns,
    to_exact_decimal,
    null_as_zero,
    ratio,
    to_fixed_point,
    zero_as_null,
)
from fieldgrade.functions.trends import (
    describe_trend,
    relative_change,
    row_count,
    row_mean,
)
from fieldgrade.operators.reshape import Derivation
from fieldgrade.operators.scoring import question_points
from fieldgrade.scorecard import Scorecard

CHANGE_PERIODS = ("far_near", "far_mid", "mid_near")

# Report column -> (unit column prefix, size column, "do you know the size?" column).
AREA_COLUMNS = {
    "total_warehouses": (
        "ofp_asset_shed",
        "shed_size_total",
        "ofp_asset_shed_size_know",
    ),
    "total_land_comm": ("land_comm", "land_comm_size", "land_comm_know"),
    "total_land_ag": ("land_ag", "land_ag_size", "land_ag_know"),
}

# Intermediate columns read by :func:`derive_cohort_trend`.
TREND_INPUT_COLUMNS = ("trend_terms", "cohort_heads", "cohort_changes")

_SEXES = ("men", "women")
_STAFF_KINDS = ("empl_paid", "empl", "empl_unpaid", "manager")
_NO_COHORT_TREND_LABEL = "Insufficient sales financial data"


def loyalty_ratios(form: Form) -> Derivation:
    """Derive the form's loyalty ratios, overall and by sex. They are not capped at 100%."""
    ratios = {}
    for loyalty in form.loyalty_ratios:
        denominator = col(loyalty.whole).cast("double")
        numerator = (
            denominator - col(loyalty.part) if loyalty.remainder else col(loyalty.part)
        )
        ratios[loyalty.name] = ratio(numerator, denominator, loyalty.scale)
    return [ratios]


def amount_per_head(series: Series, headcount_column: str) -> Column:
    """Return the latest year's amount per farmer or customer; null if either is missing or 0."""
    return ratio(zero_as_null(col(series.nearest)), col(headcount_column))


def financial_trends(
    form: Form, all_series: Sequence[Series] = MONEY_SERIES
) -> Derivation:
    """Derive each measure's amount per head, mean, year-to-year changes and trend.

    A yearly amount of 0 means "not given" and is overwritten with null. Do not score afterwards:
    the scorecard counts a profit of 0 as an answer.
    """
    metrics, trends = {}, {}
    for series in all_series:
        name = series.measure
        near, mid, far = amounts = [zero_as_null(col(year)) for year in series.years]
        metrics.update(zip(series.years, amounts))
        metrics[f"{name}_per_head"] = amount_per_head(series, form.heads)
        if series is not SALES:
            metrics[f"{name}_avg"] = row_mean(amounts, 1)
        metrics[f"{name}_data_years"] = row_count(amounts)
        for period, pair in zip(CHANGE_PERIODS, [(far, near), (far, mid), (mid, near)]):
            metrics[f"{name}_trend_{period}"] = relative_change(*pair)

        trend = row_mean(
            [col(f"{name}_trend_{period}") for period in CHANGE_PERIODS], 3
        )
        no_trend_label = form.no_trend_wording.format(measure=name)
        trends[f"{name}_trend_avg"] = trend
        trends[f"{name}_trend_desc"] = describe_trend(
            trend, no_trend_label, col(series.refused)
        )
    return metrics, trends


def cohort_trend_terms(form: Form) -> Column:
    """Build a row's cohort trend inputs from its financial trends, with changes in thousandths."""
    prefix = f"{form.cohort_trend_series.measure}_trend"
    changes = (
        to_fixed_point(col(f"{prefix}_{period}"), 3).alias(period)
        for period in CHANGE_PERIODS
    )
    sales = col(SALES.nearest).alias("sales")
    headcount = col(form.heads).alias("heads")
    return struct(sales, headcount, *changes).alias("trend_terms")


def cohort_trend_aggregates() -> list[Column]:
    """Return aggregates that sum a cohort's :func:`cohort_trend_terms`."""
    changes = (
        null_as_zero(F.sum(to_exact_decimal(col(f"trend_terms.{c}"))))
        for c in ("far_near", "far_mid")
    )
    return [
        F.sum("trend_terms.heads").alias("cohort_heads"),
        sum_columns(changes).cast("double").alias("cohort_changes"),
    ]


def derive_cohort_trend() -> Derivation:
    """Derive ``sales_avg`` and the cohort trend from row terms and :func:`cohort_trend_aggregates`.

    ``sales_avg`` is the row's latest sales divided by the cohort's total headcount. The trend adds
    the cohort's summed ``far_near`` and ``far_mid`` changes to the row's own latest change, then
    divides by 3. Neither is a conventional mean, but both match the report definitions.
    """
    trend = rint((col("cohort_changes") + col("trend_terms.mid_near")) / 3) / 1000 + 0.0
    metrics = {
        "sales_avg": ratio(zero_as_null(col("trend_terms.sales")), col("cohort_heads")),
        "total_trend_avg": trend,
        "total_trend_desc": describe_trend(trend, _NO_COHORT_TREND_LABEL),
    }
    return [metrics]


def derive_cash_reserve() -> Derivation:
    """Derive the months of expenses held in cash. Missing cash is 0; missing expenses give null."""
    cash = null_as_zero("ofp_cash_amnt")
    return [
        {"ofp_cash_amnt": cash, "monthscashreserve": ratio(cash, col("ofp_monthlyexp"))}
    ]


def derive_areas(form: Form, columns: Iterable[str]) -> Derivation:
    """Sum the shed sizes in ``columns``, convert areas to square metres and report known sizes."""
    shed_columns = takewhile(
        set(columns).__contains__, (f"shed_size_{number}" for number in count(1))
    )
    total = sum_repeat([col(name) for name in shed_columns], col("shed_num_count"))
    converted, reported = {}, {}
    for report_column, (prefix, size_column, known_column) in AREA_COLUMNS.items():
        name = f"{prefix}_size_converted"
        converted[name] = convert_area(
            col(size_column), col(f"{prefix}_um"), form.area_factors
        )
        reported[report_column] = labels.show_if_known(col(known_column), col(name))
    return {"shed_size_total": total}, converted, reported


def derive_staffing(form: Form) -> Derivation:
    """Derive paid staff counts by sex, and an absence flag and label for each kind of staff.

    A null count of managers or unpaid staff is 0, while a null count of employees is unknown.
    """
    prefix = form.staff_prefix
    counts = {"empl": [col(f"{prefix}_empl_{sex}").cast("bigint") for sex in _SEXES]}
    for kind in ("empl_unpaid", "manager"):
        counts[kind] = [null_as_zero(f"{prefix}_{kind}_{sex}") for sex in _SEXES]
    counts["empl_paid"] = [
        n - unpaid for n, unpaid in zip(counts["empl"], counts["empl_unpaid"])
    ]

    staff = {
        f"{prefix}_empl_paid_{sex}": paid
        for sex, paid in zip(_SEXES, counts["empl_paid"])
    }
    for kind in _STAFF_KINDS:
        absent = labels.all_zero_flag(counts[kind])
        name = f"{prefix}_{kind}_condition"
        staff[name] = absent
        staff[f"{name}_label"] = when(absent == 1, labels.NOT_AVAILABLE).otherwise("")
    return [staff]


def truck_labels(form: Form) -> Derivation:
    """Format each truck count for the report: "2" or "2.0" depending on the form, or "N/A"."""
    digits = 0 if form.report.whole_truck_counts else 1
    return [
        {
            f"{n}_label": labels.number_label(col(n), digits)
            for n in schemas.TRUCK_COUNT_COLUMNS
        }
    ]


def cohort_truck_label() -> Column:
    """Return an aggregate that is "Yes" if anyone in the cohort owns a truck, else "No"."""
    return labels.yes_if(bool_or(col("ofp_asset_truck") == 1)).alias(
        "total_truck_label"
    )


def derive_practice_flags(scorecard: Scorecard) -> Derivation:
    """Derive yes/no flags for apps, ledgers, inventory checks, records and goals."""
    uses_apps = labels.any_selected(map(col, schemas.APP_COLUMNS))
    has_ledger = labels.any_selected(
        col(r.column) for r in scorecard.question("pts_ledger").rules
    )
    updates_ledger = col("pts_ledger_update") <= 100
    flags = {
        "tdiapps_yesno": uses_apps,
        "tdiapps_yesno_label": labels.yes_if(uses_apps == 1),
        "pts_ledger_yesno": has_ledger,
        "pts_ledger_yesno_label": labels.yes_if(has_ledger == 1),
        "pts_inventory_yesno": labels.answered_label(col("pts_inventory")),
        "pts_ledger_update_yesno": labels.yes_if(updates_ledger, labels.NOT_APPLICABLE),
        "pts_records": labels.yes_if(
            question_points(scorecard.question("pts_records")) >= 1
        ),
        "pp_goal_label": labels.yes_no_label(col("pp_goals")),
    }
    return [flags]
