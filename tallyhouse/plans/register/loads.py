"""Incremental maintenance of a deduplicated sales table as register loads arrive.

A late-arriving row can supply its parcel's address, supersede a retained row or restore a removed
one. Every loaded row is therefore kept in ``history``, and each load reprocesses only the affected
parcels. Their sales are appended as a new revision, so write volume scales with the size of the load.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from tallyhouse.functions.times import period_conditions
from tallyhouse.operators.skew import dimension_join
from tallyhouse.plans.register.cleaning import SALE_KEYS, with_sale_keys
from tallyhouse.session import materialize, resolve_output_dir
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.revised import RevisionedTable
from tallyhouse.sources.stored import VersionedTable

DEFAULT_LOAD_DATES = (date(2023, 1, 1), date(2024, 1, 1))

_HISTORY_COLUMNS = [
    "unique_id",
    "parcel_id",
    "property_address",
    "sale_date",
    "sale_price",
    "legal_reference",
]


def _with_match_group(df: DataFrame) -> DataFrame:
    """Add ``family``, a hash key shared by all rows that can affect each other during cleaning.

    Rows with a null parcel can only match their own duplicates, so they are hashed by sale to avoid a hot key.
    """
    sale_hash = xxhash64(
        "property_address",
        col("sale_date").cast("date"),
        "sale_price",
        "legal_reference",
    )
    return df.withColumn(
        "family",
        when(col("parcel_id").isNull(), sale_hash).otherwise(xxhash64("parcel_id")),
    )


def _get_deduplicated_sale_ids(df: DataFrame) -> DataFrame:
    return (
        with_sale_keys(df)
        .groupBy("family", *SALE_KEYS)
        .agg(F.min("unique_id").alias("unique_id"))
    )


def _sales_table(spark: SparkSession, store_dir: str) -> RevisionedTable:
    return RevisionedTable(spark, f"{store_dir}/sale_revisions", ["family"])


def merge_load(load_df: DataFrame, store_dir: str) -> None:
    """Merge rows with an unseen ``unique_id`` into the sales table in ``store_dir``.

    The history is written last, so an interrupted load is reprocessed by the next run.
    """
    history = VersionedTable(load_df.sparkSession, f"{store_dir}/history")
    new_df = affected_df = _with_match_group(load_df.select(*_HISTORY_COLUMNS))
    if history.exists():
        new_df = materialize(
            new_df.join(history.read().select("unique_id"), "unique_id", "left_anti")
        )
        if new_df.isEmpty():
            return
        matched_history_df = dimension_join(
            history.read(), new_df.select("family").distinct(), ["family"], "left_semi"
        )
        affected_df = materialize(matched_history_df).unionByName(new_df)
    _sales_table(load_df.sparkSession, store_dir).revise(
        _get_deduplicated_sale_ids(affected_df)
    )
    history.append(new_df)


def stored_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the deduplicated sales last committed to ``output_dir`` by `property_sales_merge`."""
    return _sales_table(spark, output_dir).read().select("unique_id", *SALE_KEYS)


def property_sales_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_dates: Sequence[date] = DEFAULT_LOAD_DATES,
) -> DataFrame:
    """Incrementally merge unprocessed register rows into the deduplicated sales table.

    Rows are applied in batches, split on ``loaded_on`` at the ``load_dates``. The result does not depend
    on the batch boundaries, and an interrupted run resumes after its last completed batch.
    """
    sales = read_input(spark, data_dir, "property_sales")
    output_dir = resolve_output_dir(spark, output_dir)
    for in_period in period_conditions("loaded_on", load_dates):
        merge_load(sales.filter(in_period), output_dir)
    return stored_sales(spark, output_dir)
