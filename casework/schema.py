"""Column names, CSV header names and value vocabularies of the bail-request export.

The export is a wide CSV with one line per bail request. Every job reads it by
header name (never by position), keeps the 52 required columns and drops the rest.
"""

from __future__ import annotations

# CSV header name -> column name, in export order. These 52 columns must all be present.
HEADER_TO_COLUMN: dict[str, str] = {
    "__document_id": "document_id",
    "Date & Time Created": "created_at",
    "Client Name": "client_name",
    "First Name": "first_name",
    "Last Name": "last_name",
    "Date of Birth": "date_of_birth",
    "Race": "race",
    "Gender": "gender",
    "Request Status": "request_status",
    "Bail Status": "bail_status",
    "Total Bail Amount": "total_bail_amount",
    "Arrest Date": "arrest_date",
    "OCA Number": "oca_number",
    "Next Court Appearance Date": "next_court_date",
    "Attorney Name": "attorney_name",
    "Employment status?": "employment_status",
    "Is this person experiencing homelessness?": "homelessness",
    "Facility where person is held": "facility",
    "[#1] Bail Amount": "case1_bail_amount",
    "[#1] Initial Bail Amount": "case1_initial_bail_amount",
    "[#1] Bail Amount Posted": "case1_bail_amount_posted",
    "[#1] Amount Returned": "case1_amount_returned",
    "[#1] Charge Type": "case1_charge_type",
    "[#1] Charges": "case1_charges",
    "[#2] Bail Amount": "case2_bail_amount",
    "[#2] Initial Bail Amount": "case2_initial_bail_amount",
    "[#2] Bail Amount Posted": "case2_bail_amount_posted",
    "[#2] Amount Returned": "case2_amount_returned",
    "[#2] Charge Type": "case2_charge_type",
    "[#2] Charges": "case2_charges",
    "[#3] Bail Amount": "case3_bail_amount",
    "[#3] Initial Bail Amount": "case3_initial_bail_amount",
    "[#3] Bail Amount Posted": "case3_bail_amount_posted",
    "[#3] Amount Returned": "case3_amount_returned",
    "[#3] Charge Type": "case3_charge_type",
    "[#3] Charges": "case3_charges",
    "[#4] Bail Amount": "case4_bail_amount",
    "[#4] Initial Bail Amount": "case4_initial_bail_amount",
    "[#4] Bail Amount Posted": "case4_bail_amount_posted",
    "[#4] Amount Returned": "case4_amount_returned",
    "[#4] Charge Type": "case4_charge_type",
    "[#4] Charges": "case4_charges",
    "[#1] Case Number": "case1_case_number",
    "[#1] Date Posted": "case1_date_posted",
    "[#1] Bail Disposition": "case1_bail_disposition",
    "[#1] Bail Disposition Date": "case1_bail_disposition_date",
    "[#1] Case Disposition": "case1_case_disposition",
    "[#1] Case Disposition Date": "case1_case_disposition_date",
    "[#1] Bail Refunded?": "case1_bail_refunded",
    "[#1] Date Returned": "case1_date_returned",
    "[#1] Disposition": "case1_disposition",
    "[#1] Bail Posted By Who": "case1_bail_posted_by",
}

# Optional columns some exports carry; they are read when present and never required.
OPTIONAL_HEADER_TO_COLUMN: dict[str, str] = {
    "[#5] Charges": "case5_charges",
    "Intake Notes": "intake_notes",
}

REQUIRED_HEADERS: list[str] = list(HEADER_TO_COLUMN)
REQUIRED_COLUMNS: list[str] = list(HEADER_TO_COLUMN.values())
COLUMN_TO_HEADER: dict[str, str] = {c: h for h, c in HEADER_TO_COLUMN.items()}

SLOTS = (1, 2, 3, 4)

# Money columns per slot, as (measure, column suffix).
SLOT_MONEY_MEASURES: dict[str, str] = {
    "bail_amount": "bail_amount",
    "initial_bail_amount": "initial_bail_amount",
    "bail_amount_posted": "bail_amount_posted",
    "amount_returned": "amount_returned",
}


def slot_columns(suffix: str) -> list[str]:
    """The four slot columns `case1_<suffix>` .. `case4_<suffix>`."""
    return [f"case{n}_{suffix}" for n in SLOTS]


AMOUNT_COLUMNS: list[str] = ["total_bail_amount"] + [
    f"case{n}_{m}" for n in SLOTS for m in SLOT_MONEY_MEASURES.values()
]
DATE_COLUMNS: list[str] = ["date_of_birth"]
CHARGE_TYPE_COLUMNS: list[str] = slot_columns("charge_type")
CHARGE_TEXT_COLUMNS: list[str] = slot_columns("charges")

# Cell texts that mean "missing": the default missing-value markers of the common
# CSV readers (pandas 2.x `na_values` defaults), plus the empty cell.
NULL_TOKENS: list[str] = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Java regular expressions (\z = end of text, so a trailing line break never matches).
# Plain decimal money text: optional minus, digits, optional point with one or two digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# Month/day/four-digit-year, zero padding optional.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Creation time stamp, e.g. `1/30/2021 11:35:55 AM`.
CREATED_AT_FORMAT = "M/d/yyyy h:mm:ss a"

MONEY_TYPE = "decimal(18,2)"
