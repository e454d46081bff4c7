"""Data quality validation report for the wide star schema."""

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.money import INFLOW, OUTFLOW, safe_divide
from ledgerloom.functions.sql import exprs
from ledgerloom.model.star import FACT_TABLE, Star, key_of
from ledgerloom.operators.entries import add_typed_columns
from ledgerloom.operators.selection import fingerprint
from ledgerloom.quality.star_checks import (
    check_date_range,
    check_references,
    union_dimension_members,
)
from ledgerloom.session import run_concurrently

_STATISTICS = {
    "count": "count(signed_amount)",
    "min": "double(min(signed_amount))",
    "max": "double(max(signed_amount))",
    "mean": safe_divide("sum(signed_amount)", "count(signed_amount)"),
    "stddev": "stddev_samp(signed_amount)",
}

_REPORT_SCHEMA = """
    rows map<string, double>,
    checks map<string, struct<violations double, status string>>,
    valor map<string, double>
"""


def validate_wide_star(
    silver: DataFrame, star: Star, run_time: datetime
) -> dict[str, Any]:
    """Validate a stored wide star schema against its Silver source and return a report.

    The report is JSON-serializable and contains each table's row count, each check's violation
    count and PASS/FAIL status, and summary statistics for the signed amounts.
    """
    ledger = add_typed_columns(silver)
    fact = star.fact.selectExpr("data AS entry_date", "valor AS signed_amount")
    flow_exprs = (f"{INFLOW} AS inflow", f"{OUTFLOW} AS outflow")
    row_fingerprint = fingerprint([name for name in silver.columns if name != "row_no"])
    key_counts = exprs(
        "count(*) AS members", "count(*) - count(DISTINCT sk) AS repeats"
    )
    summaries = {
        "fact": fact.selectExpr(
            "count(*) AS entries",
            "count_if(entry_date IS NULL OR signed_amount IS NULL) AS incomplete",
            *flow_exprs,
            *(
                f"{statistic} AS valor_{name}"
                for name, statistic in _STATISTICS.items()
            ),
        ),
        "ledger": ledger.selectExpr(*flow_exprs),
        "copies": silver.selectExpr(
            f"count(*) - count(DISTINCT {row_fingerprint}) AS repeats"
        ),
        "keys": union_dimension_members(star.dimensions)
        .groupBy("column_name")
        .agg(*key_counts),
        "references": check_references(star),
        "dates": check_date_range(ledger, fact),
    }
    results = run_concurrently(
        silver.sparkSession, {name: df.collect for name, df in summaries.items()}
    )

    (fact_stats,), (source_stats,) = results["fact"], results["ledger"]
    member_counts = {row.column_name: row.members for row in results["keys"]}
    violations = {
        "references": sum(row.orphan_rows for row in results["references"]),
        "completeness": fact_stats.incomplete,
        "uniqueness": sum(row.repeats for row in results["keys"]),
        "duplicates": results["copies"][0].repeats,
        "totals": (fact_stats.inflow != source_stats.inflow)
        + (fact_stats.outflow != source_stats.outflow),
        "date_range": results["dates"][0].outside_rows,
    }
    return {
        "data_processamento": run_time.isoformat(),
        "rows": {
            FACT_TABLE: fact_stats.entries,
            **{name: member_counts.get(key_of(name), 0) for name in star.dimensions},
        },
        "checks": {
            name: {"violations": count, "status": "FAIL" if count else "PASS"}
            for name, count in violations.items()
        },
        "valor": {name: fact_stats[f"valor_{name}"] for name in _STATISTICS},
    }


def read_validation_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON validation report and flatten it to one row per section and metric."""

    def build_section_expr(section: str, value_expr: str, status_expr: str) -> str:
        metric_struct = f"struct({value_expr} AS metric_value, {status_expr} AS status)"
        return f"'{section}', transform_values({section}, (name, found) -> {metric_struct})"

    sections = (
        build_section_expr("rows", "found", "string(NULL)"),
        build_section_expr("checks", "found.violations", "found.status"),
        build_section_expr("valor", "found", "string(NULL)"),
    )
    return (
        spark.read.json(path, _REPORT_SCHEMA, multiLine=True)
        .selectExpr(f"stack(3, {', '.join(sections)}) AS (section, metrics)")
        .selectExpr("section", "explode(metrics) AS (metric, measure)")
        .select("section", "metric", "measure.*")
    )
