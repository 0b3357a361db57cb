"""Data cleaning for the property sales register.

Addresses are imputed before deduplication, because a re-entered sale is often missing its address
or has a different time of day.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.text import recode, split_first, split_from_right
from tallyhouse.operators.cleaning import impute_from_donors, has_duplicates
from tallyhouse.operators.relational import drop_columns, first_per_group
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.stored import VersionedTable, write_table

# Deduplication key: rows that match on all of these columns are the same sale.
SALE_KEYS = [
    "parcel_id",
    "property_address",
    "sale_date_converted",
    "sale_price",
    "legal_reference",
]
VACANT_FLAG_MAPPING = {"Y": "Yes", "N": "No"}
MAX_OWNER_ADDRESS_PARTS = 4
UNUSED_COLUMNS = ["owner_address", "tax_district", "property_address", "sale_date"]


def fill_addresses(sales: DataFrame) -> DataFrame:
    """Impute missing addresses from the parcel's first known address, recording the source row in ``donor_id``."""
    return impute_from_donors(sales, "parcel_id", "unique_id", "property_address")


def with_sale_keys(sales: DataFrame) -> DataFrame:
    """Derive the sale date and imputed address used in the deduplication key."""
    return fill_addresses(
        sales.withColumn("sale_date_converted", col("sale_date").cast("date"))
    )


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``unique_id`` for each sale."""
    return first_per_group(
        with_sale_keys(sales).drop("donor_id"), SALE_KEYS, ["unique_id"]
    )


def address_part_columns() -> dict[str, Column]:
    """Return expressions for the property's street and city and the owner's street, city and state, all untrimmed."""
    street, city = split_first("property_address")
    owner_street, owner_city, owner_state = split_from_right(
        "owner_address", 3, MAX_OWNER_ADDRESS_PARTS
    )
    return {
        "property_split_address": street,
        "property_split_city": city,
        "owner_split_address": owner_street,
        "owner_split_city": owner_city,
        "owner_split_state": owner_state,
    }


def clean_sales(sales: DataFrame) -> DataFrame:
    column_exprs = {
        "sold_as_vacant": recode("sold_as_vacant", VACANT_FLAG_MAPPING),
        **address_part_columns(),
    }
    return drop_columns(
        deduplicate_sales(sales).withColumns(column_exprs), UNUSED_COLUMNS
    )


def confirm_no_duplicates(cleaned: DataFrame) -> None:
    """Raise if any duplicate sales remain. The split street and city replace the address in the key."""
    keys = [key for key in SALE_KEYS if key != "property_address"]
    if has_duplicates(
        cleaned, [*keys, "property_split_address", "property_split_city"]
    ):
        raise ValueError("the cleaned register still holds duplicate sales")


def clean_property_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean dates, addresses and flags, remove duplicates, and write the result to ``clean_sales``.

    The written rows are checked for duplicates before they replace the previous table version.
    """
    sales = read_input(spark, data_dir, "property_sales")
    table = VersionedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/clean_sales"
    )
    table.replace(clean_sales(sales), check=confirm_no_duplicates)
    return table.read()


def address_fill_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full ``register`` with imputed addresses, and return each address with its ``donor_id``."""
    imputed_df = fill_addresses(read_input(spark, data_dir, "property_sales"))
    written_df = write_table(
        imputed_df, f"{resolve_output_dir(spark, output_dir)}/register"
    )
    return written_df.select("unique_id", "parcel_id", "property_address", "donor_id")


def address_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sale's addresses into their components, with no other cleaning."""
    sales = read_input(spark, data_dir, "property_sales")
    return sales.select(
        "unique_id",
        *(expr.alias(name) for name, expr in address_part_columns().items()),
    )
