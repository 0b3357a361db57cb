"""Input table schemas, as ordered mappings of column name to SQL type."""

DAILY_CASES = {
    "continent": "string",
    "location": "string",
    "date": "timestamp_ntz",
    "population": "double",
    "total_cases": "double",
    "new_cases": "double",
    "total_deaths": "string",
    "new_deaths": "string",
    "loaded_at": "timestamp_ntz",
}

DAILY_VACCINATIONS = {
    "location": "string",
    "date": "timestamp_ntz",
    "new_vaccinations": "string",
    "loaded_at": "timestamp_ntz",
}

PROPERTY_SALES = {
    "unique_id": "bigint",
    "parcel_id": "string",
    "property_address": "string",
    "owner_address": "string",
    "sale_date": "timestamp_ntz",
    "sale_price": "double",
    "legal_reference": "string",
    "sold_as_vacant": "string",
    "tax_district": "string",
    "loaded_on": "date",
}

MOVIES = {
    "title": "string",
    "rating": "string",
    "genre": "string",
    "year": "bigint",
    "released": "string",
    "score": "double",
    "votes": "bigint",
    "budget": "double",
    "gross": "double",
    "company": "string",
    "runtime": "double",
}

# The first ten option columns are strings because a single cell can list multiple ranks.
SURVEY_ANSWERS = {
    "respondent_id": "bigint",
    "cohort_id": "bigint",
    "sheet": "string",
    **{
        f"opt_{number:02}": "string" if number <= 10 else "double"
        for number in range(1, 46)
    },
    "submitted_at": "timestamp",
}


def _fields_of_type(sql_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), sql_type)


# The 105 fields of a cable test record. Cell n of a data-entry sheet maps to field n.
INSPECTIONS = {
    # 1-25: order, sample and personnel details
    "entry": "bigint",
    **_fields_of_type("string", "project bundle_id overall_task task sample_id"),
    **_fields_of_type("string", "verdict failing_condition unusual_condition"),
    **_fields_of_type("date", "date_received testing_completed"),
    **_fields_of_type("string", "customer manufacturer work_order"),
    "date_of_manufacture": "date",
    "cable_description": "string",
    "footage": "double",
    "samples": "bigint",
    "sampling_rate": "double",
    "total_reels": "bigint",
    **_fields_of_type(
        "string", "tested_by verified_by reviewed_by correct_markings jacket_defects"
    ),
    # 26-38: diameters
    **_fields_of_type(
        "double",
        "conductor_od_min conductor_od_max conductor_od_point_3 conductor_od_average",
    ),
    **_fields_of_type("double", "conductor_od_min_limit conductor_od_max_limit"),
    **_fields_of_type(
        "double", "overall_od_min overall_od_max overall_od_point_3 overall_od_average"
    ),
    **_fields_of_type("double", "overall_od_min_limit overall_od_max_limit"),
    "shield_cylindrical": "string",
    # 39-62: layer thickness and concentricity
    **_fields_of_type(
        "double", "shield_min shield_min_limit xlpe_min xlpe_max xlpe_min_limit"
    ),
    **_fields_of_type(
        "double", "thickness_ratio tracking_min tracking_max tracking_min_limit"
    ),
    **_fields_of_type(
        "double", "xlpe_tracking_min xlpe_tracking_max xlpe_tracking_min_limit"
    ),
    **_fields_of_type(
        "double",
        "layers_min layers_max layers_concentricity f1 f2 layers_tracking_eccentricity",
    ),
    **_fields_of_type(
        "double", "covering_min_limit tracking_eccentricity xlpe_concentricity"
    ),
    **_fields_of_type(
        "double", "tracking_concentricity covering_concentricity retest_concentricity"
    ),
    # 63-68: mass
    **_fields_of_type(
        "double",
        "dry_mass apparent_mass density length_in mass_lbs mass_lbs_per_1000ft",
    ),
    # 69-84: elongation test of the outer layer, on three specimens
    **_fields_of_type(
        "double", "tracking_thickness_a tracking_thickness_b tracking_thickness_c"
    ),
    **_fields_of_type(
        "double",
        "tracking_stress_weight_a tracking_stress_weight_b tracking_stress_weight_c",
    ),
    **_fields_of_type(
        "double", "tracking_elongation_a tracking_elongation_b tracking_elongation_c"
    ),
    **_fields_of_type(
        "double", "tracking_elongation_ums_limit tracking_elongation_dnms_limit"
    ),
    **_fields_of_type("double", "tracking_set_a tracking_set_b tracking_set_c"),
    **_fields_of_type("double", "tracking_elongation_average tracking_set_average"),
    # 85-100: elongation test of the inner layer, on three specimens
    **_fields_of_type("double", "xlpe_thickness_a xlpe_thickness_b xlpe_thickness_c"),
    **_fields_of_type(
        "double", "xlpe_stress_weight_a xlpe_stress_weight_b xlpe_stress_weight_c"
    ),
    **_fields_of_type(
        "double", "xlpe_elongation_a xlpe_elongation_b xlpe_elongation_c"
    ),
    **_fields_of_type("double", "xlpe_elongation_ums_limit xlpe_elongation_dnms_limit"),
    **_fields_of_type("double", "xlpe_set_a xlpe_set_b xlpe_set_c"),
    **_fields_of_type("double", "xlpe_elongation_average xlpe_set_average"),
    # 101-105: findings
    **_fields_of_type(
        "string",
        "xlpe_contamination tracking_contamination semicon_circular retest comments",
    ),
}

LIMIT_COLUMNS = [name for name in INSPECTIONS if name.endswith("_limit")]

INSPECTION_STAGING = {
    "sheet_id": "bigint",
    "row_no": "bigint",
    "saved_at": "timestamp",
    "cells": "array<string>",
}

SPEC_LIMITS = {
    "spec_no": "bigint",
    "cable_description": "string",
    "customer": "string",
    **dict.fromkeys(LIMIT_COLUMNS, "double"),
}

REPORT_ROUTES = {"project": "string", "destination": "string"}

COST_SCENARIOS = {
    "scenario_id": "bigint",
    "budget_id": "bigint",
    **_fields_of_type(
        "double", "cost_ratio reject_rate accept_rate pot_candidates mean_length"
    ),
    **_fields_of_type("double", "replacement_cost discount_rate outage reliability"),
    **_fields_of_type("array<double>", "replacement_rate failure_rate"),
}

SENSOR_READINGS = {
    "device_id": "bigint",
    "seq": "bigint",
    "ts": "timestamp",
    "received_at": "timestamp",
    "metric": "string",
    **_fields_of_type("double", "echo_start echo_stop value"),
}

LIGHT_READINGS = {
    "device_id": "bigint",
    "seq": "bigint",
    "ts": "timestamp",
    "phase": "string",
    **_fields_of_type("int", "alt az north sw ne se nw south head"),
}

SCHEMAS_BY_TABLE = {
    "daily_cases": DAILY_CASES,
    "daily_vaccinations": DAILY_VACCINATIONS,
    "property_sales": PROPERTY_SALES,
    "movies": MOVIES,
    "survey_answers": SURVEY_ANSWERS,
    "inspections": INSPECTIONS,
    "inspection_staging": INSPECTION_STAGING,
    "spec_limits": SPEC_LIMITS,
    "report_routes": REPORT_ROUTES,
    "cost_scenarios": COST_SCENARIOS,
    "sensor_readings": SENSOR_READINGS,
    "light_readings": LIGHT_READINGS,
}
