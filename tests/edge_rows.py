"""Fourteen hand-made bail requests covering the rule boundaries.

All names, amounts and charges are made up for the tests. Columns not listed are
null. Expected values assume ages measured on 2023-02-28.
"""

from casework.schema import REQUIRED_COLUMNS

AS_OF = "2023-02-28"

_COLS = [
    "document_id", "date_of_birth", "gender", "race", "request_status", "bail_status", "total_bail_amount",
    "case1_bail_disposition", "case1_charge_type", "case2_charge_type", "case1_charges", "case2_charges",
]
_ROWS = [
    ("e01", "2/29/2000", "Cis Man", "Black", "Completed", "Returned", "1000", "Dismissed", "Misdemeanor", None, "Theft", None),
    ("e02", "02/28/1990", "Male", "White", "Completed", "Partial Return", "234.50", "Guilty of Lesser", "Misdemeanor", "Felony", "Theft", "Domestic Assault"),
    ("e03", "3/1/1990", "Cis Woman", "Hispanic/Latinx", "Completed", "Eligible for Return", "500", "Bond Revoked", "Felony & Misdemeanor", None, "Assault - DV", "dom. assault"),
    ("e04", "1/5/1980", "Female", "Asian", "Completed", "Final Forfeit", "2000", None, None, "Misdemeanor", None, "Random Search Refusal"),
    ("e05", None, None, None, "Completed", "Returned", "300", "Abated By Death", "Felony", None, "D.V.", None),
    ("e06", "6/15/1970", "male", "white", "Completed", "FTA", None, None, "Misdemeanor", None, "Trespass", None),
    ("e07", "6/15/1995", "Male", "White", "In Process", "FTA", "750", None, "Felony", None, "Theft", None),
    ("e08", "2/28/2007", "Female", "White", "New", "Returned", "400", "Capias Served", "Misdemeanor", None, "Domestic Assault", None),
    ("e09", "3/1/2007", "Male", "Black", "Completed", "Posted", "100", None, "Misdemeanor", None, "Trespass", None),
    ("e10", "1/1/1985", "Male", "Black", "Bail Not Made", None, "5000", None, "Felony", None, "Theft", None),
    ("e11", "1/1/1975", "Non-binary", "White", "Bail Not Made", "FTA", "7001", None, "Felony", None, "Theft", None),
    ("e12", "6/1/2023", "Female", "Black", None, "Returned", "900", None, None, None, None, None),
    ("e13", "1/1/1960", "Male", "White", "Withdrawn", None, None, None, None, None, None, None),
    ("e14", "1/1/2000", "Female", "Black", "Completed", "Pending", "100", None, "Misdemeanor", None, "Theft", None),
]


def edge_frame(spark):
    rows = []
    for r in _ROWS:
        d = dict(zip(_COLS, r))
        rows.append(tuple(d.get(c) for c in REQUIRED_COLUMNS))
    schema = ", ".join(f"{c} string" for c in REQUIRED_COLUMNS)
    return spark.createDataFrame(rows, schema)
