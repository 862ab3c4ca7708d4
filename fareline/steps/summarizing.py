"""Steps that compute the intermediate metrics used in the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fareline.functions import figures, trip
from fareline.operators import kpis, quality
from fareline.operators.enrich import ZONE_KEY
from fareline.operators.fences import drop_outliers
from fareline.plans.inputs import read_raw, read_trusted, read_valid
from fareline.plans.quality import quality_impact
from fareline.rules import DEFAULT_RULES, DEFAULT_YEAR
from fareline.sources.outputs import OutputFolder
from fareline.sources.tables import read_zones


def profile_non_null(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count non-null values per column for trips whose pickup precedes their dropoff."""
    stages = {"chronological": trip.is_chronological()}
    profile_df = quality.profile_columns(read_raw(spark, data_dir, year), stages)
    return profile_df.select("column_name", "non_null_count")


def profile_nulls(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each column's data type and null count after outlier removal."""
    inliers_df = drop_outliers(read_valid(spark, data_dir, year))
    profile_df = quality.profile_columns(inliers_df, {"inliers": lit(True)})
    return profile_df.select("column_name", "dtype", "null_count")


def count_rows(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the raw and trusted trip counts."""
    raw_count = col("total_registros_raw")
    return quality_impact(spark, data_dir, year=year).select(
        raw_count.alias("raw_trips"),
        (raw_count - col("registros_descartados")).alias("trusted_trips"),
    )


def sum_revenue(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return total fares for raw trips (including refunds) and for trusted trips."""
    impact_df = quality_impact(spark, data_dir, year=year)
    return impact_df.select("ingreso_bruto", "ingreso_neto").toDF(
        "gross_revenue", "net_revenue"
    )


def percent_lost(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the unrounded percentages of rows and revenue removed by cleaning."""
    rows_lost_pct = figures.percent(
        col("registros_descartados"), col("total_registros_raw")
    )
    return quality_impact(spark, data_dir, year=year).select(
        rows_lost_pct.alias("rows_lost_pct"),
        col("impacto_ingresos").alias("revenue_lost_pct"),
    )


def format_metrics(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Format the cleaning impact metrics as human-readable strings."""
    return quality_impact(spark, data_dir, year=year).select(
        col("registros_descartados_por").alias("rows_lost"),
        figures.dollar_text(col("ingreso_bruto")).alias("gross_revenue"),
        figures.dollar_text(col("ingreso_neto")).alias("net_revenue"),
        figures.percent_text(col("impacto_ingresos")).alias("revenue_lost"),
    )


def sink_report_json(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None
) -> DataFrame:
    """Write only the cleaning impact metrics as a JSON report, then read it back."""
    impact_df = quality_impact(spark, data_dir, year=year)
    return OutputFolder(spark, output_dir).replace_report("quality_report", impact_df)


def zone_kpis(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute the trip count and mean ratios for each named zone, before ranking."""
    location_totals_df = kpis.aggregate_by_location(
        read_trusted(spark, data_dir, year, DEFAULT_RULES)
    )
    return kpis.zone_means(location_totals_df, read_zones(spark, data_dir))


def sort_group_keys(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Sort the zone KPIs in report order: by zone, then borough."""
    return zone_kpis(spark, data_dir, year=year).orderBy(*ZONE_KEY)


def overall_kpis(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute the execution report's three citywide KPIs as unweighted means across zones."""
    return kpis.city_means(zone_kpis(spark, data_dir, year=year))


def rank_profitability(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Rank zones by mean fare per mile."""
    ranked_df = kpis.with_zone_ranks(zone_kpis(spark, data_dir, year=year))
    return ranked_df.select(*ZONE_KEY, "ingreso_promedio_milla", "ranking_rentabilidad")


def rank_speed(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Rank zones by mean speed."""
    ranked_df = kpis.with_zone_ranks(zone_kpis(spark, data_dir, year=year))
    return ranked_df.select(*ZONE_KEY, "velocidad_promedio_mph", "ranking_eficiencia")


def project_columns(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Select the names, mean fare per mile and trip count of the ten most profitable zones."""
    top_zones_df = kpis.get_most_profitable_zones(zone_kpis(spark, data_dir, year=year))
    return top_zones_df.select(*ZONE_KEY, "ingreso_promedio_milla", "cantidad_viajes")
