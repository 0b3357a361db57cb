"""Specification limits by cable and customer, and the thickness check that uses them.

The join on cable and customer is case-insensitive but whitespace-sensitive, and null keys never match.
If several specifications match, the one with the lowest ``spec_no`` applies.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    struct,
    trunc,
)

from tallyhouse.functions.numbers import nan_to_null, percent_of
from tallyhouse.operators.relational import first_per_group
from tallyhouse.operators.skew import dimension_join
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.schemas import LIMIT_COLUMNS
from tallyhouse.sources.stored import write_table

SPEC_KEYS = ["cable_description", "customer"]

_DIAMETER_SUFFIXES = ("min", "max", "point_3", "average")
# The fields that each limit applies to. Limits ending in ``_min_limit`` are minimums, the rest maximums.
# The covering is the two insulating layers, excluding the shield.
FIELDS_BY_LIMIT = {
    "conductor_od_min_limit": [
        f"conductor_od_{suffix}" for suffix in _DIAMETER_SUFFIXES
    ],
    "conductor_od_max_limit": [
        f"conductor_od_{suffix}" for suffix in _DIAMETER_SUFFIXES
    ],
    "overall_od_min_limit": [f"overall_od_{suffix}" for suffix in _DIAMETER_SUFFIXES],
    "overall_od_max_limit": [f"overall_od_{suffix}" for suffix in _DIAMETER_SUFFIXES],
    "shield_min_limit": ["shield_min"],
    "xlpe_min_limit": ["xlpe_min"],
    "tracking_min_limit": ["tracking_min"],
    "xlpe_tracking_min_limit": ["xlpe_tracking_min"],
    "covering_min_limit": ["xlpe_tracking_min"],
    "tracking_elongation_ums_limit": ["tracking_elongation_average"],
    "tracking_elongation_dnms_limit": ["tracking_elongation_average"],
    "xlpe_elongation_ums_limit": ["xlpe_elongation_average"],
    "xlpe_elongation_dnms_limit": ["xlpe_elongation_average"],
}

_JOIN_KEYS = [f"{name}_key" for name in SPEC_KEYS]


def _with_join_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {key: lower(name) for key, name in zip(_JOIN_KEYS, SPEC_KEYS)}
    )


def with_spec(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Add a ``spec`` struct with the matching specification's number and limits, or null if none matches."""
    effective_specs = first_per_group(_with_join_keys(specs), _JOIN_KEYS, ["spec_no"])
    lookup = effective_specs.select(
        *_JOIN_KEYS, struct("spec_no", *LIMIT_COLUMNS).alias("spec")
    )
    return dimension_join(_with_join_keys(records), lookup, _JOIN_KEYS).drop(
        *_JOIN_KEYS
    )


def with_spec_limits(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Override each record's limits with its specification's non-null limits, and add ``spec_no``."""
    limits = {name: coalesce(f"spec.{name}", name) for name in LIMIT_COLUMNS}
    return (
        with_spec(records, specs)
        .withColumns({**limits, "spec_no": col("spec.spec_no")})
        .drop("spec")
    )


def _thickness_and_limit() -> tuple[Column, Column]:
    return nan_to_null("xlpe_tracking_min"), nan_to_null("xlpe_tracking_min_limit")


def passes_thickness() -> Column:
    """Return whether the combined layer thickness strictly exceeds its minimum. Null or NaN fails."""
    thickness, limit = _thickness_and_limit()
    return coalesce(thickness > limit, lit(False))


def _read_records_with_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_spec_limits(
        read_input(spark, data_dir, "inspections"),
        read_input(spark, data_dir, "spec_limits"),
    )


def apply_spec_limits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full ``inspections`` table with updated limits, and return each record's 13 limits."""
    written_df = write_table(
        _read_records_with_limits(spark, data_dir),
        f"{resolve_output_dir(spark, output_dir)}/inspections",
    )
    return written_df.select("entry", "spec_no", *LIMIT_COLUMNS)


def covering_thickness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's combined layer thickness, its effective minimum, and whether it passed."""
    return _read_records_with_limits(spark, data_dir).select(
        "entry",
        "xlpe_tracking_min",
        col("xlpe_tracking_min_limit").alias("min_limit"),
        passes_thickness().alias("passed"),
    )


def spec_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every measurement that violates one of the 13 effective limits, for auditing verdicts.

    Minimums are exclusive, as in the thickness check, and maximums are inclusive. Each of the
    three diameters and their average is checked against both limits. Checks with a null or NaN
    measurement or limit are skipped.
    """
    checks_sql = ", ".join(
        f"('{limit}' AS limit_name, '{field}' AS field_name, "
        f"nanvl({field}, NULL) AS measured, nanvl({limit}, NULL) AS limit_value)"
        for limit, fields in FIELDS_BY_LIMIT.items()
        for field in fields
    )
    checks_df = _read_records_with_limits(spark, data_dir).selectExpr(
        "entry", f"inline(array({checks_sql}))"
    )
    return checks_df.filter(
        "IF(endswith(limit_name, '_min_limit'), measured <= limit_value, measured > limit_value)"
    )


def unmatched_spec_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cable and customer pairs, as entered, that match no specification."""
    key_counts = (
        read_input(spark, data_dir, "inspections")
        .groupBy(*SPEC_KEYS)
        .agg(count("*").alias("records"), F.min("entry").alias("first_entry"))
    )
    return (
        with_spec(key_counts, read_input(spark, data_dir, "spec_limits"))
        .filter("spec IS NULL")
        .drop("spec")
    )


def spec_conformance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thickness check's pass rate and worst margin per manufacturer and test month."""
    thickness, limit = _thickness_and_limit()
    checked_count = count(thickness - limit)
    passed_count = count_if(passes_thickness())
    month = trunc("testing_completed", "month").alias("test_month")
    return (
        _read_records_with_limits(spark, data_dir)
        .groupBy("manufacturer", month)
        .agg(
            count("*").alias("records"),
            checked_count.alias("checked"),
            passed_count.alias("passed"),
            percent_of(passed_count, checked_count).alias("pass_percentage"),
            F.min(thickness - limit).alias("worst_margin"),
        )
    )
