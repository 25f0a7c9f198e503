"""Peak stress analysis: test whether peak demand is growing faster than average demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.cluster import run_concurrently, materialize
from wattledger.functions import dates
from wattledger.functions.quantities import (
    HOURS_PER_DAY,
    MWH_PER_MU,
    get_sum_and_count_columns,
    ratio,
    sum_and_count,
)
from wattledger.operators import inference
from wattledger.operators.dimensions import with_state
from wattledger.operators.growth import MIN_FULL_YEAR_ROWS
from wattledger.operators.joins import lookup
from wattledger.schemas import QUANTITY


def fy_peak_ratio(
    facts: DataFrame, states: DataFrame, min_rows: int = MIN_FULL_YEAR_ROWS
) -> DataFrame:
    """Compute each state's peak-to-average demand ratio for every full financial year."""
    energy_sum, energy_count = get_sum_and_count_columns("energy")
    # Scale both operands to integers and divide once, so equal ratios yield identical doubles.
    scale_factor = 10**QUANTITY.scale
    peak_to_average = ratio(
        F.col("peak") * energy_count * (HOURS_PER_DAY * scale_factor),
        energy_sum * (MWH_PER_MU * scale_factor),
    )
    return (
        facts.groupBy("state_id", dates.fin_year_start("report_date").alias("year"))
        .agg(
            F.count("*").alias("days_reported"),
            F.max("peak_demand_mw").alias("peak"),
            *sum_and_count(F.col("energy_met_mu"), "energy"),
        )
        .filter(F.col("days_reported") >= min_rows)
        .transform(with_state, states, "grid_code")
        .select(
            "state_name",
            dates.fin_year_label(F.col("year")).alias("fin_year"),
            "grid_code",
            "days_reported",
            peak_to_average.alias("peak_to_avg_ratio"),
        )
    )


def paired_fy_differences(ratios: DataFrame) -> DataFrame:
    """Compute the change in each state's ratio between its grid's two latest financial years."""
    ratios = materialize(ratios)
    years_desc = F.sort_array(F.collect_set("fin_year"), asc=False)
    comparison_years = ratios.groupBy("grid_code").agg(
        F.get(years_desc, 1).alias("prior_fy"), F.get(years_desc, 0).alias("recent_fy")
    )
    ratio_by_year = F.map_from_entries(
        F.collect_list(F.struct("fin_year", "peak_to_avg_ratio"))
    )
    return (
        ratios.groupBy("grid_code", "state_name")
        .agg(ratio_by_year.alias("by_year"))
        .transform(lookup, comparison_years, "grid_code")
        .withColumn("prior_ratio", F.try_element_at("by_year", "prior_fy"))
        .withColumn("recent_ratio", F.try_element_at("by_year", "recent_fy"))
        .drop("by_year")
        .withColumn("difference", F.col("recent_ratio") - F.col("prior_ratio"))
        .filter(F.col("difference").isNotNull())
    )


def peak_stress_test(
    differences: DataFrame, alpha: float = inference.ALPHA
) -> DataFrame:
    """Test each grid for an increase in the peak-to-average ratio.

    Uses a paired t-test if the differences pass the normality test, otherwise a signed-rank test.
    """
    differences = materialize(differences)
    normality, signed_rank = run_concurrently(
        differences.sparkSession,
        lambda: inference.normality_test(differences, "grid_code", "state_name", alpha),
        lambda: inference.signed_rank_test(differences, "grid_code"),
    )
    paired_t = inference.paired_t_test(differences, "grid_code")

    def format_results(
        results: DataFrame, test_name: str, statistic_col: str, is_normal: bool
    ) -> DataFrame:
        return results.select(
            "grid_code",
            F.lit(is_normal).alias("is_normal"),
            F.lit(test_name).alias("test_name"),
            F.col(statistic_col).alias("statistic"),
            "p_value",
        )

    test_results = format_results(
        paired_t, "paired_t", "t_statistic", is_normal=True
    ).union(format_results(signed_rank, "signed_rank", "statistic", is_normal=False))
    decision = F.when(F.col("p_value") < alpha, "reject").otherwise("fail_to_reject")
    return (
        normality.withColumnRenamed("p_value", "normality_p")
        .join(test_results, ["grid_code", "is_normal"])
        .join(
            differences.select("grid_code", "prior_fy", "recent_fy").distinct(),
            "grid_code",
        )
        .select(
            "grid_code",
            "prior_fy",
            "recent_fy",
            "states_compared",
            "normality_p",
            "test_name",
            "statistic",
            "p_value",
            decision.alias("decision"),
        )
    )
