"""Independent DuckDB SQL reference queries that define the expected results of the register jobs."""

_FILLED_SALES = """(
    SELECT s.* REPLACE (coalesce(s.property_address, d.address) AS property_address),
        s.sale_date::DATE AS sale_date_converted,
        CASE WHEN s.property_address IS NULL THEN d.donor_id END AS donor_id
    FROM property_sales s LEFT JOIN (
        SELECT parcel_id, min(unique_id) AS donor_id, arg_min(property_address, unique_id) AS address
        FROM property_sales WHERE property_address IS NOT NULL GROUP BY parcel_id
    ) d USING (parcel_id)
)"""

_SALE_KEYS = (
    "parcel_id, property_address, sale_date_converted, sale_price, legal_reference"
)

_NUMBERED_SALES = f"""(
    SELECT *, count(*) OVER same_sale AS row_num, min(unique_id) OVER same_sale AS kept_id
    FROM {_FILLED_SALES} WINDOW same_sale AS (PARTITION BY {_SALE_KEYS} ORDER BY unique_id)
)"""

_OWNER_ADDRESS_PARTS = "regexp_split_to_array(owner_address, '[,.]')"

_ADDRESS_PART_COLUMNS = f"""
    string_split(property_address, ',')[1] AS property_split_address,
    CASE WHEN contains(property_address, ',')
        THEN regexp_replace(property_address, '^[^,]*,', '') END AS property_split_city,
    CASE WHEN len({_OWNER_ADDRESS_PARTS}) <= 4 THEN nullif({_OWNER_ADDRESS_PARTS}[-3], '') END AS owner_split_address,
    CASE WHEN len({_OWNER_ADDRESS_PARTS}) <= 4 THEN nullif({_OWNER_ADDRESS_PARTS}[-2], '') END AS owner_split_city,
    CASE WHEN len({_OWNER_ADDRESS_PARTS}) <= 4 THEN nullif({_OWNER_ADDRESS_PARTS}[-1], '') END AS owner_split_state"""

_NORMALIZED_VACANT_FLAG = "lower(rtrim(sold_as_vacant, ' '))"
_RECODED_VACANT_FLAG = f"CASE {_NORMALIZED_VACANT_FLAG} WHEN 'y' THEN 'Yes' WHEN 'n' THEN 'No' ELSE sold_as_vacant END"

CLEAN_SALES = f"""
SELECT unique_id, parcel_id, sale_price, legal_reference, {_RECODED_VACANT_FLAG} AS sold_as_vacant, loaded_on,
    sale_date_converted, {_ADDRESS_PART_COLUMNS}
FROM {_NUMBERED_SALES} WHERE row_num = 1"""

DISTINCT_SALES = (
    f"SELECT unique_id, {_SALE_KEYS} FROM {_NUMBERED_SALES} WHERE row_num = 1"
)

DUPLICATE_SALES = f"SELECT unique_id, kept_id, row_num, {_SALE_KEYS} FROM {_NUMBERED_SALES} WHERE row_num > 1"

FILLED_ADDRESSES = (
    f"SELECT unique_id, parcel_id, property_address, donor_id FROM {_FILLED_SALES}"
)

SPLIT_ADDRESSES = f"SELECT unique_id, {_ADDRESS_PART_COLUMNS} FROM property_sales"

DONOR_CANDIDATES = """
SELECT lacking.unique_id, donor.unique_id AS donor_id, parcel_id, donor.property_address AS donor_address
FROM property_sales lacking JOIN property_sales donor USING (parcel_id)
WHERE lacking.property_address IS NULL AND lacking.unique_id != donor.unique_id"""

VACANT_FLAG_COUNTS = f"""
SELECT sold_as_vacant, count(sold_as_vacant) AS value_count, {_RECODED_VACANT_FLAG} AS recoded
FROM property_sales GROUP BY sold_as_vacant ORDER BY value_count"""

CLEANING_SUMMARY = f"""
SELECT loaded_on, count(*) AS rows_in, count(donor_id) AS addresses_filled,
    count(*) FILTER (property_address IS NULL) AS addresses_missing,
    count(*) FILTER ({_NORMALIZED_VACANT_FLAG} IN ('y', 'n')) AS flags_recoded,
    count(*) FILTER (length(regexp_replace(owner_address, '[^,.]', '', 'g')) >= 4) AS owners_unsplit,
    count(*) FILTER (row_num > 1) AS duplicates_removed,
    count(*) FILTER (row_num = 1) AS rows_kept
FROM {_NUMBERED_SALES} GROUP BY loaded_on"""
