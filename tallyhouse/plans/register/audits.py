"""Dry-run reports for reviewing the changes that cleaning would make to the register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, min_by, size, when

from tallyhouse.functions.text import pieces, recode
from tallyhouse.operators.cleaning import find_duplicates, find_donor_candidates
from tallyhouse.plans.register.cleaning import (
    MAX_OWNER_ADDRESS_PARTS,
    SALE_KEYS,
    VACANT_FLAG_MAPPING,
    with_sale_keys,
)
from tallyhouse.session import materialize
from tallyhouse.sources.inputs import read_input


def address_donor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sale that has no address with every other sale of its parcel as a candidate imputation donor."""
    sales = read_input(spark, data_dir, "property_sales")
    candidates = find_donor_candidates(
        sales, "parcel_id", "unique_id", "property_address"
    )
    return candidates.select(
        "unique_id", "donor_id", "parcel_id", col("donor_value").alias("donor_address")
    )


def vacant_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sold-as-vacant value with its count and recoded form, rarest first. Null has a count of 0."""
    grouped = read_input(spark, data_dir, "property_sales").groupBy("sold_as_vacant")
    counts = grouped.agg(count("sold_as_vacant").alias("value_count"))
    recoded = counts.withColumn(
        "recoded", recode("sold_as_vacant", VACANT_FLAG_MAPPING)
    )
    return recoded.orderBy("value_count", "sold_as_vacant")


def duplicate_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that deduplication removes, each with the ID of the row that is retained."""
    sales = with_sale_keys(read_input(spark, data_dir, "property_sales")).select(
        "unique_id", *SALE_KEYS
    )
    duplicates = find_duplicates(materialize(sales), SALE_KEYS, "unique_id")
    return duplicates.select("unique_id", "kept_id", "row_num", *SALE_KEYS)


def property_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per load that cleaning imputes, recodes, fails to split, removes and retains."""
    sales = with_sale_keys(read_input(spark, data_dir, "property_sales"))
    quality_flags = {
        "addresses_filled": col("donor_id").isNotNull(),
        "addresses_missing": col("property_address").isNull(),
        "flags_recoded": recode("sold_as_vacant", VACANT_FLAG_MAPPING)
        != col("sold_as_vacant"),
        "owners_unsplit": size(pieces("owner_address")) > MAX_OWNER_ADDRESS_PARTS,
    }
    count_exprs = {"rows_in": count("*")} | {
        name: count_if(name) for name in quality_flags
    }
    flagged = sales.withColumns({**quality_flags, "load": col("loaded_on")})
    # Grouping sets produce both levels in one pass: a row per load, and a row per sale under its retained row's load.
    aggregated = flagged.groupingSets([["load"], SALE_KEYS], "load", *SALE_KEYS).agg(
        grouping("load").alias("is_sale"),
        min_by("loaded_on", "unique_id").alias("loaded_on"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    load_totals = aggregated.groupBy("loaded_on").agg(
        *(
            F.sum(when(col("is_sale") == 0, col(name))).alias(name)
            for name in count_exprs
        ),
        F.sum("is_sale").alias("rows_kept"),
    )
    return load_totals.selectExpr(
        "loaded_on",
        *count_exprs,
        "rows_in - rows_kept AS duplicates_removed",
        "rows_kept",
    )
