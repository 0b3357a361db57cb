from datetime import date, datetime

import pytest

from tallyhouse.plans import register
from tallyhouse.plans.register import sql
from tallyhouse.plans.register.cleaning import (
    clean_sales,
    confirm_no_duplicates,
    fill_addresses,
)
from tallyhouse.sources import revised
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.stored import read_table
from tests.support import (
    assert_same_rows,
    append_input_rows,
    parametrize_jobs,
    run_with_crashes,
    collect_sorted_tuples,
)


def make_sale(unique_id, address, **fields):
    return {
        "unique_id": unique_id,
        "parcel_id": "p",
        "property_address": address,
        "sale_date": datetime(2022, 5, 1),
        "sale_price": 9.0,
        "loaded_on": date(2022, 6, 1),
        **fields,
    }


@parametrize_jobs(
    {
        register.clean_property_sales: sql.CLEAN_SALES,
        register.property_sales_merge: sql.DISTINCT_SALES,
        register.address_donor_candidates: sql.DONOR_CANDIDATES,
        register.address_fill_update: sql.FILLED_ADDRESSES,
        register.address_split: sql.SPLIT_ADDRESSES,
        register.vacant_flag_counts: sql.VACANT_FLAG_COUNTS,
        register.duplicate_sales_audit: sql.DUPLICATE_SALES,
        register.property_cleaning_summary: sql.CLEANING_SUMMARY,
    }
)
def test_job_matches_reference_sql(compare_on_every_input, job, query):
    compare_on_every_input(job, query)


def test_deduplicates_sales_after_filling_missing_address(spark, tmp_path):
    duplicate_sale = make_sale(2, "1 A ST, X", sale_date=datetime(2022, 5, 1, 16, 4))
    data_dir = append_input_rows(
        tmp_path / "in", "property_sales", [make_sale(1, None), duplicate_sale]
    )
    cleaned_df = run_with_crashes(
        lambda: register.clean_property_sales(spark, data_dir, str(tmp_path / "out"))
    )
    assert collect_sorted_tuples(
        cleaned_df, "unique_id", "property_split_address", "property_split_city"
    ) == [(1, "1 A ST", " X")]


def test_remaining_duplicates_raise_error(spark, tmp_path):
    data_dir = append_input_rows(tmp_path, "property_sales", [make_sale(1, None)])
    cleaned_df = clean_sales(read_input(spark, data_dir, "property_sales"))
    with pytest.raises(ValueError, match="duplicate"):
        confirm_no_duplicates(cleaned_df.union(cleaned_df))


def test_address_fill_preserves_other_columns_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    register.address_fill_update(spark, awkward_dir, str(tmp_path))
    stored_df = read_table(spark, f"{tmp_path}/register").drop("donor_id")
    original_df = read_input(spark, awkward_dir, "property_sales")
    assert_same_rows(
        stored_df.drop("property_address").toArrow(),
        original_df.drop("property_address").toArrow(),
    )
    assert_same_rows(
        fill_addresses(stored_df).drop("donor_id").toArrow(), stored_df.toArrow()
    )


def test_incremental_loads_restore_update_and_replace_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(revised, "MAX_REVISIONS", 3)

    def merge():
        return register.property_sales_merge(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", ()
        )

    def append_and_merge(*rows):
        append_input_rows(tmp_path / "in", "property_sales", rows)
        sales_df = run_with_crashes(merge)
        assert set(merge().inputFiles()) == set(sales_df.inputFiles())
        return collect_sorted_tuples(sales_df, "unique_id", "property_address")

    assert append_and_merge(
        make_sale(5, "Old"), make_sale(6, None), make_sale(9, "Far", parcel_id="q")
    ) == [(5, "Old"), (9, "Far")]
    assert append_and_merge(make_sale(2, "New", sale_price=1.0)) == [
        (2, "New"),
        (5, "Old"),
        (6, "New"),
        (9, "Far"),
    ]
    assert append_and_merge(make_sale(1, "Old")) == [(1, "Old"), (2, "New"), (9, "Far")]


def test_incremental_load_writes_only_affected_parcels(spark, tmp_path):
    def append_and_merge(rows):
        data_dir = append_input_rows(tmp_path / "in", "property_sales", rows)
        return register.property_sales_merge(spark, data_dir, f"{tmp_path}/out", ())

    initial_df = append_and_merge(
        make_sale(n, "Here", parcel_id=str(n // 2), sale_price=float(n))
        for n in range(1000)
    )
    updated_df = append_and_merge(
        make_sale(1000 + n, None, parcel_id=str(n), sale_price=-1.0) for n in range(10)
    )
    assert updated_df.count() == 1010
    assert (
        spark.read.parquet(
            *set(updated_df.inputFiles()) - set(initial_df.inputFiles())
        ).count()
        == 30
    )


def test_audits_report_duplicates_cleaning_summary_and_vacant_flag_counts(
    spark, tmp_path
):
    first_load_date = date(2022, 6, 1)
    second_load_date = date(2022, 6, 8)
    rows = [
        make_sale(1, None, sold_as_vacant="y ", loaded_on=second_load_date),
        make_sale(
            2,
            "A",
            sold_as_vacant=" Y",
            sale_date=datetime(2022, 5, 1, 9),
            owner_address="a.b,c,d,e",
        ),
        make_sale(3, "A", sold_as_vacant=" Y", owner_address="a.b,c,d"),
        make_sale(4, "a"),
        make_sale(5, None, parcel_id=None),
    ]
    data_dir = append_input_rows(tmp_path, "property_sales", rows)
    duplicates_df = register.duplicate_sales_audit(spark, data_dir)
    assert collect_sorted_tuples(duplicates_df, "unique_id", "kept_id", "row_num") == [
        (2, 1, 2),
        (3, 1, 3),
    ]
    summary_df = register.property_cleaning_summary(spark, data_dir)
    assert collect_sorted_tuples(summary_df) == [
        (first_load_date, 4, 0, 1, 0, 1, 2, 2),
        (second_load_date, 1, 1, 0, 1, 0, 0, 1),
    ]
    ascending_flag_counts = register.vacant_flag_counts(spark, data_dir).collect()
    assert ascending_flag_counts == [(None, 0, None), ("y ", 1, "Yes"), (" Y", 2, " Y")]
