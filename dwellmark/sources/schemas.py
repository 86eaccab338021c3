"""Declared schemas of the input tables, with columns in storage order."""

from __future__ import annotations

from collections.abc import Mapping

from dwellmark.functions.columns import ident

Columns = Mapping[str, str]

# Fields of a reported sale, in source file order.
SALE_FIELDS: Columns = {
    "region": "string",
    "lot": "string",
    "lot_main": "double",
    "lot_sub": "double",
    "name": "string",
    "area": "double",
    "contract_ym": "int",
    "contract_day": "int",
    "floor": "int",
    "built_year": "int",
    "road": "string",
    "cancelled_on": "double",
    "filed_on": "string",
    "deal_type": "string",
    "broker_location": "string",
    "complex_type": "string",
    "phone": "string",
    "fax": "string",
    "legacy_intro": "string",
    "tenure_type": "string",
    "management_type": "string",
    "corridor_type": "string",
    "heating_type": "string",
    "buildings": "double",
    "households": "double",
    "builder": "string",
    "developer": "string",
    "occupancy_approved_on": "string",
    "gross_area": "double",
    "residential_area": "double",
    "fee_area": "double",
    "units_to_60": "double",
    "units_60_85": "double",
    "units_85_135": "double",
    "units_over_135": "double",
    "homepage": "string",
    "registered_on": "string",
    "modified_on": "string",
    "insurance_no": "string",
    "security_type": "string",
    "power_contract": "string",
    "cleaning_type": "string",
    "footprint_area": "double",
    "parking": "double",
    "mandate_class": "string",
    "complex_approved_on": "string",
    "permit": "string",
    "fee_uploaded": "string",
    "lon": "double",
    "lat": "double",
    "complex_applied_on": "string",
}
PRICED_SALE_FIELDS: Columns = {**SALE_FIELDS, "target": "bigint"}

TABLES: Mapping[str, Columns] = {
    "deals_train": {"row_id": "bigint", **PRICED_SALE_FIELDS},
    "deals_test": {"row_id": "bigint", **SALE_FIELDS},
    "submission_template": {"row_id": "bigint", "target": "bigint"},
    "deal_file_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "geocoder_replies": {
        "reply_id": "bigint",
        "address": "string",
        "replied_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "gazetteer": {
        "entry_id": "bigint",
        "address": "string",
        "lon": "double",
        "lat": "double",
    },
    "subway_stations": {
        "station_id": "bigint",
        "station_name": "string",
        "line_name": "string",
        "lat": "double",
        "lon": "double",
    },
    "bus_stops": {
        "stop_id": "bigint",
        "stop_name": "string",
        "lon": "double",
        "lat": "double",
    },
    "landmarks": {
        "point_id": "bigint",
        "landmark": "string",
        "lat": "double",
        "lon": "double",
    },
    "loan_rates": {"rate_month": "bigint", "loanrate": "double"},
    "district_population": {
        "stat_year": "int",
        "area_name": "string",
        "class_name": "string",
        "population": "bigint",
    },
    "stat_payloads": {
        "payload_id": "bigint",
        "feed": "string",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
}

# Row ids are assigned independently in each sales table, so a sale needs a composite key.
SALE_KEY_COLUMNS = ("is_test", "row_id")

# Stored as numbers, but these are categorical codes rather than quantities.
CODE_COLUMNS = ("lot_main", "lot_sub")

# Placeholders that the reporting system writes for missing values.
NULL_PLACEHOLDERS = {"filed_on": " ", "deal_type": "-", "broker_location": "-"}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(
        f"{ident(name)} {data_type}" for name, data_type in columns.items()
    )
