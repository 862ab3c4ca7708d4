"""Data quality metrics: rows and revenue removed by cleaning, and column completeness."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from fareline.functions.figures import (
    dollar_text,
    percent_decrease,
    percent_text,
    total,
    sum_if,
)
from fareline.operators.cleaning import RULE_NAMES


def compute_cleaning_impact(outcomes: DataFrame) -> DataFrame:
    """Compare raw and trusted totals from the cleaning outcomes in one row, even for empty input.

    Gross revenue (``ingreso_bruto``) includes refunds, so ``impacto_ingresos``, the percentage of
    it that cleaning removes, can be negative. Percentages are null when the denominator is zero.
    """
    is_trusted = col("failed_rule").isNull()
    raw_trips = total("trips")
    trusted_trips = sum_if(is_trusted, "trips")
    gross_revenue = total("revenue")
    net_revenue = sum_if(is_trusted, "revenue")
    return outcomes.agg(
        raw_trips.alias("total_registros_raw"),
        net_revenue.alias("ingreso_total_limpio"),
        (raw_trips - trusted_trips).alias("registros_descartados"),
        percent_text(percent_decrease(raw_trips, trusted_trips)).alias(
            "registros_descartados_por"
        ),
        gross_revenue.alias("ingreso_bruto"),
        net_revenue.alias("ingreso_neto"),
        percent_decrease(gross_revenue, net_revenue).alias("impacto_ingresos"),
    )


def build_revenue_chart_data(cleaning_impact: DataFrame) -> DataFrame:
    """Unpivot gross and net revenue from ``compute_cleaning_impact`` into labelled bar chart rows."""
    labels = {"ingreso_bruto": "Ingreso Bruto", "ingreso_neto": "Ingreso Neto"}
    return (
        cleaning_impact.withColumnsRenamed(labels)
        .unpivot([], list(labels.values()), "label", "amount")
        .withColumn("amount_text", dollar_text(col("amount")))
    )


def build_cleaning_funnel(outcomes: DataFrame) -> DataFrame:
    """Return one row per cleaning rule with its input, rejected and output row counts."""
    failed_rule = col("failed_rule")
    steps = []
    for index, rule in enumerate(RULE_NAMES):
        rows_in = sum_if(
            failed_rule.isNull() | failed_rule.isin(*RULE_NAMES[index:]), "trips"
        )
        rows_rejected = sum_if(failed_rule == rule, "trips")
        steps.append(
            struct(
                lit(index + 1).alias("step"),
                lit(rule).alias("rule_name"),
                rows_in.alias("rows_in"),
                rows_rejected.alias("rows_rejected"),
                (rows_in - rows_rejected).alias("rows_out"),
                sum_if(failed_rule == rule, "revenue").alias("revenue_rejected"),
            )
        )
    return outcomes.agg(array(*steps).alias("steps")).select(inline("steps"))


def profile_columns(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Count the null and non-null values of every column at each stage, in a single scan.

    ``stages`` maps each stage name to the predicate that selects its rows. An empty stage has
    zero counts.
    """
    flag_cols = {stage: f"in_stage_{index}" for index, stage in enumerate(stages)}
    count_cols = {name: f"present_{index}" for index, name in enumerate(df.columns)}
    counts = df.groupBy(
        *(condition.alias(flag_cols[stage]) for stage, condition in stages.items())
    ).agg(
        count("*").alias("rows"),
        *(count(name).alias(alias) for name, alias in count_cols.items()),
    )
    profile_structs = [
        struct(
            lit(stage).alias("stage"),
            lit(name).alias("column_name"),
            lit(dtype).alias("dtype"),
            sum_if(col(flag_col), count_cols[name]).alias("non_null_count"),
            sum_if(col(flag_col), "rows").alias("rows"),
        )
        for stage, flag_col in flag_cols.items()
        for name, dtype in df.dtypes
    ]
    return (
        counts.agg(array(*profile_structs).alias("cells"))
        .select(inline("cells"))
        .withColumn("null_count", col("rows") - col("non_null_count"))
        .drop("rows")
    )
