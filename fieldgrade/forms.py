"""Configuration for the farmer, farmer-by-client and retailer assessments.

All three share the same operators and column names. A :class:`Form` specifies which answer
columns to read, and the labels and output column names used in its report.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from fieldgrade import schemas

# Grouping keys for all benchmarks when both forms are processed together. Key comparison is
# exact and null-safe.
COHORT_KEYS = ("form", "project", "phase_pl")

# The answer code for "don't know", or "refused" in a *_refused column.
UNKNOWN = 99


@dataclass(frozen=True)
class Series:
    """Column names for one financial measure over the last three years."""

    measure: str
    nearest: str
    middle: str
    furthest: str

    @property
    def years(self) -> tuple[str, str, str]:
        return self.nearest, self.middle, self.furthest

    @property
    def refused(self) -> str:
        return f"{self.nearest}_refused"


SALES = Series(
    "sales", "ofp_valuenearestyear", "ofp_valuemiddleyear", "ofp_valuefurthestyear"
)
PROFIT = Series(
    "profit", "ofp_profit_nearestyear", "ofp_profitmiddleyear", "ofp_profitfurthestyear"
)
LOSS = Series(
    "loss", "ofp_loss_nearestyear", "ofp_loss_middleyear", "ofp_loss_furthestyear"
)
MONEY_SERIES = (SALES, PROFIT, LOSS)


@dataclass(frozen=True)
class Ratio:
    """The ratio ``part / whole * scale``, or its complement if ``remainder`` is set."""

    name: str
    part: str
    whole: str
    scale: float = 100.0
    remainder: bool = False


@dataclass(frozen=True)
class Benchmark:
    """Display settings for the cohort mean and top quartile of a one-decimal indicator.

    Precision is 0 or 1 decimal places; ``mean_digits=None`` leaves the mean unrounded.
    ``default`` is the fallback for both statistics when a cohort has no values.
    """

    indicator: str
    mean_digits: int | None = None
    topq_digits: int = 1
    default: float | None = None


@dataclass(frozen=True)
class CodebookLayout:
    """Column names and yes/no choice list names used in a codebook file."""

    variable_column: str
    choice_list_column: str
    yes_no_list: str
    yes_no_unknown_list: str


@dataclass(frozen=True, eq=False)
class ReportStyle:
    """Output conventions for a form's full report. Downstream dashboards depend on these."""

    # Maps internal derived column names to report column names, where they differ.
    names: Mapping[str, str]
    # Decoded variables whose missing codes are left null.
    without_sentinel: tuple[str, ...]
    # Variables that get the missing-code sentinel whether or not they are decoded.
    with_sentinel: tuple[str, ...]
    # String columns that are left empty instead of being filled with "N/A".
    blank_text: tuple[str, ...]
    # Per-variable overrides for the "don't know" label.
    unknown_wording: Mapping[str, str]
    whole_truck_counts: bool
    cohort_truck_flag: bool
    undecoded: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False)
class Form:
    """An interview form and its assessment configuration.

    ``name`` selects the form's exports, scorecard and codebook. ``job`` namespaces its outputs
    so that two assessments of the same form can share an output root.
    """

    name: str
    job: str
    cohort: tuple[str, ...]
    metadata: Mapping[str, str]
    answers: Mapping[str, str]
    respondent_key: str
    # Column containing the number of farmers or customers that the business serves.
    heads: str
    loyal_counts: tuple[str, ...]
    staff_prefix: str
    tidied: tuple[str, ...]
    loyalty_ratios: tuple[Ratio, ...]
    loyalty_benchmarks: tuple[Benchmark, ...]
    sales_benchmark: Benchmark
    reserve_benchmark: Benchmark
    cohort_trend_series: Series
    no_trend_wording: str
    # Conversion factors to square metres, by unit code; None if the unit cannot be converted.
    area_factors: Mapping[int, float | None]
    codebook_layout: CodebookLayout
    report: ReportStyle

    @property
    def exported(self) -> dict[str, str]:
        """Column names and SQL types that an export can contain."""
        return {**self.metadata, **self.answers}

    @property
    def columns(self) -> dict[str, str]:
        """Column names and SQL types of the submissions table."""
        return {**schemas.INGESTION_COLUMNS, **self.exported}

    @property
    def required(self) -> list[str]:
        """The columns that every export must have."""
        return [name for name in self.exported if name not in schemas.OPTIONAL_COLUMNS]

    @property
    def schema(self) -> str:
        """The submissions table's schema as DDL."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def cohort_schema(self) -> str:
        """The cohort columns as DDL."""
        return ", ".join(f"{name} {self.metadata[name]}" for name in self.cohort)

    @property
    def benchmarks(self) -> tuple[Benchmark, ...]:
        return *self.loyalty_benchmarks, self.sales_benchmark, self.reserve_benchmark

    def __repr__(self) -> str:
        return f"Form({self.job})"


_NORMALIZED_TEXT_COLUMNS = (
    "project",
    "phase_pl",
    "enumerator",
    "resp_sex_pl",
    "assessor_pl",
    "primary_resp_name_final",
    "businessname_final",
    *schemas.PLACE_COLUMNS,
)
_PER_HEAD_NAMES = {
    "profit_per_head": "profit_per_nfarmer",
    "loss_per_head": "loss_per_nfarmer",
}
_WITHOUT_SENTINEL = ("land_comm_um", "land_ag_um", *schemas.YEARLY_OUTCOME_COLUMNS)
_WITH_SENTINEL = ("ofp_borrowed_issues", "pts_fs_audit")
_BLANK_TEXT = ("pts_ledger_update_label", "pts_inventory_label", "pts_bk_how_label")

FARMER = Form(
    name="farmer",
    job="farmer",
    cohort=("project", "phase_pl"),
    metadata=schemas.FARMER_METADATA,
    answers=schemas.FARMER_ANSWERS,
    respondent_key="mfid_key",
    heads="cms_network",
    loyal_counts=("cms_loyals", "cms_loyalp"),
    staff_prefix="cms",
    tidied=(*_NORMALIZED_TEXT_COLUMNS, "cms_credit97"),
    loyalty_ratios=(
        Ratio("total_rtloyal_network_inputs", "cms_loyalp", "cms_network"),
        Ratio("female_rtloyal_network_inputs", "cms_loyalp_women", "cms_loyalp"),
        Ratio("male_rtloyal_network_inputs", "cms_loyalp_men", "cms_loyalp"),
        Ratio("total_rtloyal_network_product", "cms_loyals", "cms_network"),
        Ratio("female_rtloyal_network_product", "cms_loyals_women", "cms_loyals"),
        Ratio("male_rtloyal_network_product", "cms_loyals_men", "cms_loyals"),
    ),
    loyalty_benchmarks=(
        Benchmark("total_rtloyal_network_inputs"),
        Benchmark("total_rtloyal_network_product"),
    ),
    sales_benchmark=Benchmark("sales_per_head", default=0.0),
    reserve_benchmark=Benchmark("monthscashreserve", mean_digits=1, topq_digits=0),
    cohort_trend_series=SALES,
    no_trend_wording="Insufficient {measure} financial data",
    # Square feet, square metres, hectares, acres.
    area_factors={1: 0.093, 2: 1.0, 3: 10000.0, 4: 4047.0},
    codebook_layout=CodebookLayout(
        "original_name", "choice_labels", "yesno_label", "yesno99_label"
    ),
    report=ReportStyle(
        names={
            "cms_loyal_network_sc": "cms_loyal_network",
            "rm_group_scw": "rm_groups_scw",
            **{
                f"cs_categ_{stat}": f"cms_categ_{stat}"
                for stat in ("scw", "avg", "min", "max", "median", "variance", "topq")
            },
            **{
                f"sales_per_head{suffix}": f"sales_per_nfarmer{suffix}"
                for suffix in ("", "_avg", "_topq")
            },
            **_PER_HEAD_NAMES,
            "total_trend_avg": "total_sales_trend_avg",
            "total_trend_desc": "total_sales_trend_desc",
        },
        without_sentinel=_WITHOUT_SENTINEL,
        with_sentinel=(
            *_WITH_SENTINEL,
            *(f"cms_credit_{code}" for code in (1, 2, 97)),
            *(f"cms_inputcredit_{code}" for code in (1, 2)),
        ),
        blank_text=(
            *_BLANK_TEXT,
            "pts_fs_prep_label",
            "businessname_final",
            "cms_credit97",
        ),
        unknown_wording={},
        whole_truck_counts=False,
        cohort_truck_flag=False,
    ),
)

FARMER_BY_CLIENT = replace(
    FARMER,
    job="farmer_by_client",
    cohort=("client_pl", "phase_pl"),
    report=replace(
        FARMER.report,
        whole_truck_counts=True,
        cohort_truck_flag=True,
        undecoded=("ofp_borrowed_lender",),
    ),
)

RETAILER = Form(
    name="retailer",
    job="retailer",
    cohort=("project", "phase_pl"),
    metadata=schemas.RETAILER_METADATA,
    answers=schemas.RETAILER_ANSWERS,
    respondent_key="rtid_key",
    heads="cs_customer",
    loyal_counts=("cs_loyal",),
    staff_prefix="cs",
    tidied=_NORMALIZED_TEXT_COLUMNS,
    loyalty_ratios=(
        Ratio("loyal_customer_ratio", "cs_loyal", "cs_customer", scale=1.0),
        Ratio("loyal_female_customer_ratio", "cs_loyal_women", "cs_loyal"),
        Ratio(
            "loyal_male_customer_ratio", "cs_loyal_women", "cs_loyal", remainder=True
        ),
    ),
    loyalty_benchmarks=(Benchmark("loyal_customer_ratio"),),
    sales_benchmark=Benchmark(
        "sales_per_head", mean_digits=1, topq_digits=0, default=0.0
    ),
    reserve_benchmark=Benchmark(
        "monthscashreserve", mean_digits=1, topq_digits=0, default=0.0
    ),
    cohort_trend_series=PROFIT,
    no_trend_wording="Insufficient financial data",
    # Square feet, square metres, hectares, acres, square yards, "other".
    area_factors={1: 0.0929, 2: 1.0, 3: 10000.0, 4: 4046.86, 5: 0.8361, 97: None},
    codebook_layout=CodebookLayout("name", "choice_list", "yesno", "yesno99"),
    report=ReportStyle(
        names={
            "cs_loyal_customer_sc": "cs_loyal_customer",
            "rmee_group_scw": "rmee_groups_scw",
            "rm_categ_scw": "rmee_categ_scw",
            "loyal_customer_ratio_avg": "loyal_customer_avg",
            "loyal_customer_ratio_topq": "loyal_customer_topq",
            **{
                f"sales_per_head{suffix}": f"sale_per_customer{suffix}"
                for suffix in ("", "_avg", "_topq")
            },
            **_PER_HEAD_NAMES,
            "total_trend_avg": "total_profit_trend_avg",
            "total_trend_desc": "total_profit_trend_desc",
            "total_truck_label": "total_trucksize_label",
        },
        without_sentinel=(*_WITHOUT_SENTINEL, "ofp_asset_shed", "pts_bk_how"),
        with_sentinel=_WITH_SENTINEL,
        blank_text=_BLANK_TEXT,
        unknown_wording=dict.fromkeys(
            ("ofp_acct", "ofp_bankacct", "ofp_borrowed"), "Do not know"
        ),
        whole_truck_counts=True,
        cohort_truck_flag=True,
    ),
)

FORMS = (FARMER, RETAILER)
JOBS = {form.job: form for form in (FARMER, FARMER_BY_CLIENT, RETAILER)}
