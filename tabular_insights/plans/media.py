"""Media-spending analyses: which public bodies fund which outlets, and do the
spending patterns of the ministries cluster by party?

Each ``*_report`` / analysis function takes DataFrames; the ``run_*`` functions
take ``(spark, tables_dir)`` and read ``transfers.parquet`` from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import period_quarter, period_year
from ..functions.rules import tag_by_period_rules, tag_by_rules, tag_flags
from ..operators.aggregates import (
    describe_columns,
    distinct_keys,
    money_sum,
    spend_by_quarter,
    transfer_type_totals,
)
from ..operators.encoding import build_dictionary, encode_with_dictionary
from ..operators.filters import exclude_keywords, filter_periods, filter_region, filter_transfer_types, tag_constant
from ..operators.evaluation import residuals
from ..operators.reports import format_report, sort_report, top_shares
from ..operators.shares import (
    cohort_pairs,
    fraction_of_total,
    ministry_cohort,
    normalize_by_group,
    share_of_media_income,
    share_of_org_budget,
    spend_profile_map,
)
from ..session import read_table
from ..sources.transfers import load_transfers


def transfers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_transfers(read_table(spark, tables_dir, "transfers"))


# --- shares and reports -------------------------------------------------------


def media_income_shares(transfers: DataFrame) -> DataFrame:
    """Every payer's share of each outlet's income (no licence fees)."""
    return share_of_media_income(filter_transfer_types(transfers))


def media_dependence_report(transfers: DataFrame, min_pct: float = 5.0, min_total: float = 50000.0, n: int = 100) -> DataFrame:
    """Payers supplying at least ``min_pct`` percent of an outlet's income, for
    outlets with at least ``min_total`` euros; the first ``n`` by outlet income."""
    return top_shares(media_income_shares(transfers), min_pct, min_total, n)


def printed_dependence_report(transfers: DataFrame, **kw) -> DataFrame:
    """The dependence report as printed: money rounded with separators, share at one decimal."""
    return format_report(media_dependence_report(transfers, **kw)).orderBy("rank")


def org_budget_shares(transfers: DataFrame) -> DataFrame:
    """Each outlet's share of every payer's media spending (no licence fees)."""
    return share_of_org_budget(filter_transfer_types(transfers))


def quarterly_spend_profile(transfers: DataFrame) -> DataFrame:
    """Total spending per quarter over all transfer types, ordered by quarter."""
    return sort_report(spend_by_quarter(transfers), [F.col("period").asc_nulls_first()])


def quarterly_spend_summary(transfers: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of the quarterly totals."""
    totals = spend_by_quarter(transfers).filter(F.col("period").isNotNull())
    return describe_columns(totals, ["total"])


def org_share_of_total(transfers: DataFrame) -> DataFrame:
    """Each organisation's fraction of all reported spending (no licence fees)."""
    return fraction_of_total(filter_transfer_types(transfers), "organisation", "amount")


def party_tags(transfers: DataFrame) -> DataFrame:
    """Party code and multi-hot party flags for every distinct organisation."""
    tagged = distinct_keys(transfers, "organisation").withColumn("polOr", tag_by_rules("organisation"))
    return tag_flags(tagged, code_col="polOr")


def party_code_by_government(transfers: DataFrame) -> DataFrame:
    """Party code of each organisation in each quarter, by government in office."""
    pairs = (
        transfers.select("organisation", "period")
        .where(F.col("organisation").isNotNull() & F.col("period").isNotNull())
        .distinct()
    )
    return tag_by_period_rules(pairs).select("organisation", "period", "government", "polOr")


def party_spend_by_quarter(transfers: DataFrame) -> DataFrame:
    """Payments and amount per quarter and party code of the payer (no licence fees)."""
    kept = filter_transfer_types(transfers).filter(F.col("period").isNotNull())
    return (
        kept.withColumn("polOr", tag_by_rules("organisation"))
        .groupBy("period", "polOr")
        .agg(F.count(F.lit(1)).alias("transfers"), money_sum().alias("amount"))
    )


def organisation_media_dictionary(transfers: DataFrame) -> DataFrame:
    """Dense ids for every distinct organisation and outlet: ``(kind, name, id)``."""
    orgs = build_dictionary(transfers, "organisation", "id").select(
        F.lit("organisation").alias("kind"), F.col("organisation").alias("name"), "id"
    )
    media = build_dictionary(transfers, "media", "id").select(
        F.lit("media").alias("kind"), F.col("media").alias("name"), "id"
    )
    return orgs.unionByName(media)


def encode_transfers(transfers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Transfers with ``orgId`` and ``mediaId``; names absent or NULL encode as -1."""
    orgs = dictionary.filter(F.col("kind") == "organisation").select("name", "id")
    media = dictionary.filter(F.col("kind") == "media").select("name", "id")
    out = encode_with_dictionary(transfers, "organisation", orgs, "orgId", key_col="name")
    return encode_with_dictionary(out, "media", media, "mediaId", key_col="name")


def non_political_cohort(transfers: DataFrame, match: str = "all") -> DataFrame:
    """Budget shares of the comparison cohort outside the ministries, party code 0."""
    kept = filter_periods(exclude_keywords(filter_transfer_types(transfers), match=match))
    return tag_constant(cohort_pairs(kept), "polOr", 0)


def normalized_share_matrix(transfers: DataFrame) -> DataFrame:
    """Ministry-outlet shares with each outlet's column scaled to sum to one."""
    pairs = cohort_pairs(ministry_cohort(transfers))
    out = normalize_by_group(pairs.select("organisation", "media", "pct"), "media", "pct", "normalized")
    return out.select("organisation", "media", "pct", "normalized")


def media_profile(transfers: DataFrame) -> DataFrame:
    """Per outlet of the ministry cohort: payers, amount and summed shares."""
    pairs = cohort_pairs(ministry_cohort(transfers))
    return pairs.groupBy("media").agg(
        F.count(F.lit(1)).alias("payers"),
        money_sum("sumAmountByOrg").alias("amount"),
        F.sum("pct").alias("pct_sum"),
    )


def media_profile_summary(transfers: DataFrame) -> DataFrame:
    return describe_columns(media_profile(transfers), ["payers", "amount", "pct_sum"])


def state_spend_trends(transfers: DataFrame, states: list[str] | None = None) -> DataFrame:
    """Per federal state, least squares of single payments on year and quarter.

    The fit uses per-state sufficient statistics from one aggregation (shifted
    by constants for precision) and a closed-form solve of the normal
    equations in SQL expressions; rmse and r2 come from a second pass over the
    residuals. A state whose solution is not unique gets NULL coefficients.
    """
    rows = filter_transfer_types(transfers).filter(
        F.col("federalState").isNotNull() & F.col("period").isNotNull() & F.col("amount").isNotNull()
    )
    if states is not None:
        rows = rows.filter(F.col("federalState").isin(*states))
    rows = rows.select(
        "federalState",
        period_year("period").alias("year"),
        period_quarter("period").alias("quarter"),
        F.col("amount").cast("double").alias("y"),
    )
    fits = _ols_two(rows, "federalState", "year", "quarter", "y")
    return fits


def _ols_two(rows: DataFrame, key: str, x1: str, x2: str, y: str) -> DataFrame:
    """Per-``key`` OLS ``y = a + b1 x1 + b2 x2`` from one pass of (co)variances.

    Coefficients and errors are NULL where the solution is not unique; ``r2`` is
    also NULL where all values of ``y`` are equal.
    """
    st = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(x1).alias("mu"), F.avg(x2).alias("mv"), F.avg(y).alias("mw"),
        F.var_pop(x1).alias("cuu"), F.var_pop(x2).alias("cvv"), F.var_pop(y).alias("cww"),
        F.covar_pop(x1, x2).alias("cuv"), F.covar_pop(x1, y).alias("cuw"), F.covar_pop(x2, y).alias("cvw"),
    )
    cuu, cvv, cww, cuv, cuw, cvw = (F.col(c) for c in ("cuu", "cvv", "cww", "cuv", "cuw", "cvw"))
    det = cuu * cvv - cuv * cuv
    unique = (cuu > 0) & (cvv > 0) & (det > F.lit(1e-9) * cuu * cvv)
    fitted = st.withColumns(
        {
            "b_year": F.when(unique, F.try_divide(cvv * cuw - cuv * cvw, det)),
            "b_quarter": F.when(unique, F.try_divide(cuu * cvw - cuv * cuw, det)),
        }
    )
    b1, b2 = F.col("b_year"), F.col("b_quarter")
    # Rounding may push the residual variance just below zero.
    mse = F.when(b1.isNotNull(), F.greatest(cww - b1 * cuw - b2 * cvw, F.lit(0.0)))
    return fitted.select(
        key,
        "rows",
        (F.col("mw") - b1 * F.col("mu") - b2 * F.col("mv")).alias("intercept"),
        "b_year",
        "b_quarter",
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, cww)).alias("r2"),
    )


def state_spend_trend(transfers: DataFrame, state: str = "AT-6") -> tuple[DataFrame, DataFrame]:
    """Trend of single payments in one state: ``(name, value)`` rows and residuals.

    Raises ``ValueError`` when the least-squares solution is not unique.
    """
    fit = state_spend_trends(transfers, [state]).first()
    if fit is None or fit["intercept"] is None:
        raise ValueError(f"least-squares trend for {state!r} is not unique")
    spark = transfers.sparkSession
    metrics = spark.createDataFrame(
        [
            ("intercept", float(fit["intercept"])),
            ("year", float(fit["b_year"])),
            ("quarter", float(fit["b_quarter"])),
            ("mse", float(fit["rmse"]) ** 2),
            ("rmse", float(fit["rmse"])),
            ("r2", fit["r2"]),
        ],
        "name string, value double",
    )
    payments = filter_region(filter_transfer_types(transfers), "federalState", state)
    rows = payments.filter(F.col("period").isNotNull() & F.col("amount").isNotNull())
    pred = F.lit(fit["intercept"]) + F.lit(fit["b_year"]) * period_year("period") + F.lit(fit["b_quarter"]) * period_quarter("period")
    return metrics, residuals(rows.withColumn("prediction", pred), "amount")


# Quarter (YYYYQ) of each state's election.
STATE_ELECTIONS = {
    "AT-1": 20152, "AT-2": 20131, "AT-3": 20131, "AT-4": 20153, "AT-5": 20132,
    "AT-6": 20152, "AT-7": 20132, "AT-8": 20143, "AT-9": 20154,
}


def election_spending(transfers: DataFrame, elections: dict[str, int] = STATE_ELECTIONS) -> DataFrame:
    """Each state's spending per quarter, set against its usual quarter.

    Every state gets every quarter of the payments, with 0 where it paid nothing.
    ``score`` is the distance from the state's mean in sample standard deviations.
    """
    rows = filter_transfer_types(transfers).filter((F.col("period") % 10).between(1, 4))
    sums = rows.groupBy("federalState", "period").agg(money_sum().alias("paid"))
    calendar = F.array(*[F.struct(F.lit(s).alias("federalState"), F.lit(q).alias("election")) for s, q in elections.items()])
    grid = rows.select("period").distinct().select("period", F.inline(calendar))

    def quarters(period: str):
        return F.floor(F.col(period) / 10) * 4 + F.col(period) % 10

    filled = grid.join(sums, ["federalState", "period"], "left").select(
        "federalState",
        "period",
        (quarters("period") - quarters("election")).cast("int").alias("quarters_from_election"),
        F.coalesce("paid", F.lit(0)).cast("decimal(28,2)").alias("amount"),
    )
    state = Window.partitionBy("federalState")
    value = F.col("amount").cast("double")
    spread = F.stddev_samp(value).over(state)
    return filled.withColumn("score", F.when(spread > 0, (value - F.avg(value).over(state)) / spread))


# --- (spark, tables_dir) jobs -------------------------------------------------


def run_load_transfers(spark, tables_dir):
    return transfers_table(spark, tables_dir)


def run_transfer_type_totals(spark, tables_dir):
    return transfer_type_totals(transfers_table(spark, tables_dir))


def run_media_income_shares(spark, tables_dir):
    return media_income_shares(transfers_table(spark, tables_dir))


def run_media_dependence_report(spark, tables_dir):
    return media_dependence_report(transfers_table(spark, tables_dir))


def run_org_budget_shares(spark, tables_dir):
    return org_budget_shares(transfers_table(spark, tables_dir))


def run_quarterly_spend_profile(spark, tables_dir):
    return quarterly_spend_profile(transfers_table(spark, tables_dir))


def run_org_share_of_total(spark, tables_dir):
    return org_share_of_total(transfers_table(spark, tables_dir))


def run_party_tags(spark, tables_dir):
    return party_tags(transfers_table(spark, tables_dir))


def run_party_code_by_government(spark, tables_dir):
    return party_code_by_government(transfers_table(spark, tables_dir))


def run_party_spend_by_quarter(spark, tables_dir):
    return party_spend_by_quarter(transfers_table(spark, tables_dir))


def run_organisation_media_dictionary(spark, tables_dir):
    return organisation_media_dictionary(transfers_table(spark, tables_dir))


def run_non_political_cohort(spark, tables_dir):
    return non_political_cohort(transfers_table(spark, tables_dir))


def run_normalized_share_matrix(spark, tables_dir):
    return normalized_share_matrix(transfers_table(spark, tables_dir))


def run_media_profile(spark, tables_dir):
    return media_profile(transfers_table(spark, tables_dir))


def run_spend_profile_map(spark, tables_dir):
    return spend_profile_map(transfers_table(spark, tables_dir))


def run_state_spend_trends(spark, tables_dir):
    return state_spend_trends(transfers_table(spark, tables_dir))


def run_state_spend_trend(spark, tables_dir):
    return state_spend_trend(transfers_table(spark, tables_dir))[0]


def quarter_outliers(transfers: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Quarterly totals (all transfer types) with their z-score against all
    quarters, flagged when more than ``sigmas`` sample standard deviations
    from the mean. The mean and deviation are scalar subqueries over the
    one-row-per-quarter totals."""
    totals = spend_by_quarter(transfers).filter(F.col("period").isNotNull()).filter(F.col("total").isNotNull())
    t = F.col("total").cast("double")
    mean = totals.select(F.avg(t)).scalar()
    sd = totals.select(F.stddev_samp(t)).scalar()
    z = F.try_divide(t - mean, sd)
    return totals.select("period", "total", z.alias("z"), F.coalesce(F.abs(z) > F.lit(sigmas), F.lit(False)).alias("outlier"))


def run_quarter_outliers(spark, tables_dir):
    return quarter_outliers(transfers_table(spark, tables_dir))


def payer_concentration(transfers: DataFrame) -> DataFrame:
    """How much each outlet depends on few payers (licence fees excluded).

    Per outlet with a non-zero total: payers (organisations with a share),
    top_share, the largest payer's percentage of the outlet's income, and hhi,
    the sum of squared payer fractions (1 when a single payer funds it all).
    Shares are summed over the payer's federal states first.
    """
    kept = filter_transfer_types(transfers).filter(F.col("media").isNotNull())
    per_payer = kept.groupBy("media", "organisation").agg(money_sum().alias("paid"))
    totals = per_payer.groupBy("media").agg(money_sum("paid").alias("total"))
    shares = per_payer.join(totals, "media").filter(F.col("paid").isNotNull()).withColumn(
        "f", F.try_divide(F.col("paid").cast("double"), F.col("total").cast("double"))
    ).filter(F.col("f").isNotNull())
    return shares.groupBy("media").agg(
        F.count(F.lit(1)).alias("payers"),
        (F.max("f") * 100.0).alias("top_share"),
        F.sum(F.col("f") * F.col("f")).alias("hhi"),
    )


def run_payer_concentration(spark, tables_dir):
    return payer_concentration(transfers_table(spark, tables_dir))


def run_election_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spending of every state and quarter relative to the state's election."""
    return election_spending(transfers_table(spark, tables_dir))
