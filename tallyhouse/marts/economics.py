"""Unit economics: cohort lifetime value (LTV) to date compared with customer acquisition cost (CAC)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import below, first_match, money_sum, ratio
from tallyhouse.marts.cohorts import QUARTERLY_COHORT_KEY
from tallyhouse.operators.frames import alias_columns
from tallyhouse.settings import CostAssumptions

# Health scores keyed by (minimum LTV/CAC ratio, minimum retention percentage).
HEALTH_SCORES = {(4, 50): 90, (3, 40): 75, (2, 30): 60, (1.5, 20): 45, (1, 0): 30}

# Status labels keyed by the exclusive upper bound of the LTV/CAC ratio.
HEALTH_LABELS = {
    1: "CRITICAL: Not recovering CAC",
    2: "WARNING: Low margins",
    3: "ACCEPTABLE: Room for improvement",
    4: "GOOD: Healthy unit economics",
}
BEST_HEALTH_LABEL = "EXCELLENT: Strong unit economics"


def unit_economics(quarterly_retention: DataFrame, costs: CostAssumptions) -> DataFrame:
    """Compute unit economics using each state's estimated CAC."""
    return _compute_unit_economics(
        quarterly_retention,
        _estimate_cac(costs),
        F.lit(costs.source),
        costs.gross_margin,
    )


def from_spend(
    quarterly_retention: DataFrame, marketing_spend: DataFrame, costs: CostAssumptions
) -> DataFrame:
    """Compute unit economics using the CAC from recorded campaign spend in each cohort's quarter and state.

    Falls back to the estimated CAC unless total spend and total customers acquired are both positive.
    """
    totals = {
        "state_spend": money_sum("spend"),
        "state_customers_acquired": F.sum("customers_acquired"),
    }
    quarter = F.trunc("month", "quarter").alias("cohort_quarter_start")
    quarterly_spend = marketing_spend.groupBy(quarter, "customer_state").agg(
        *alias_columns(**totals)
    )
    cohorts = quarterly_retention.join(
        quarterly_spend, quarterly_spend.columns[:2], "left"
    ).fillna(0, list(totals))
    has_recorded_cac = F.least(*totals) > 0
    cac = F.when(has_recorded_cac, ratio(*totals)).otherwise(_estimate_cac(costs))
    cac_source = F.when(has_recorded_cac, "marketing_spend").otherwise("estimate")
    return _compute_unit_economics(
        cohorts, cac, cac_source, costs.gross_margin, *totals
    )


def _estimate_cac(costs: CostAssumptions) -> Column:
    cac_rules = (
        (F.col("customer_state") == state, float(cost))
        for state, cost in costs.cac_by_state.items()
    )
    return first_match(cac_rules, float(costs.default_cac))


def _compute_unit_economics(
    cohorts: DataFrame,
    cac: Column,
    cac_source: Column,
    gross_margin: float,
    *passthrough_cols: str
) -> DataFrame:
    """Compute CAC, payback and health metrics for each row of the quarterly retention mart.

    `payback_quarter` is set only on the row where `has_paid_back_cac` changes from false to true, so it stays null
    for a cohort that pays back in its first quarter. The contribution margin subtracts a single customer's CAC from
    the whole cohort's gross profit.
    """
    ltv = F.col("ltv_to_date")
    gross_profit = F.col("cumulative_revenue") * gross_margin
    cohorts_with_cac = cohorts.select(
        *QUARTERLY_COHORT_KEY,
        "quarters_since_cohort",
        "cohort_quarter_label",
        "cohort_size",
        "ltv_to_date",
        "cumulative_revenue",
        "cumulative_orders",
        "retention_rate_pct",
        *passthrough_cols,
        *alias_columns(
            cac=cac,
            cac_data_source=cac_source,
            customer_profit=ltv - cac,
            ltv_cac_ratio=ratio(ltv, cac),
            has_paid_back_cac=ltv >= cac,
            estimated_gross_profit=gross_profit,
            contribution_margin_per_customer=gross_profit - cac,
        ),
    )

    ltv_cac_ratio = F.col("ltv_cac_ratio")
    retention = F.col("retention_rate_pct")
    has_paid_back = F.col("has_paid_back_cac")
    previously_paid_back = F.lag(has_paid_back).over(
        Window.partitionBy(*QUARTERLY_COHORT_KEY).orderBy("quarters_since_cohort")
    )
    health_rules = (
        ((ltv_cac_ratio >= min_ratio) & (retention >= min_retention), score)
        for (min_ratio, min_retention), score in HEALTH_SCORES.items()
    )
    return cohorts_with_cac.withColumns(
        {
            "payback_quarter": F.when(
                has_paid_back & ~previously_paid_back, F.col("quarters_since_cohort")
            ),
            "cohort_health_score": first_match(health_rules, 15),
            "unit_economics_status": below(
                ltv_cac_ratio, HEALTH_LABELS, BEST_HEALTH_LABEL
            ),
        }
    )
