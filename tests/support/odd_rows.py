"""Edge-case rows for every table: boundary values, nulls, duplicates and malformed input.

All data is synthetic, including the identity numbers, the password and the
deliberately corrupted lines and XML.
"""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import records as make
from tests.support.job_files import (
    columns,
    build_xml_element,
    flow,
    build_job_file,
    build_mapping_xml,
    build_etl_job_file,
    node,
)
from tests.support.records import NOON, TODAY

FAKE_PASSWORD = "not-a-real-secret"
_ONE_MICROSECOND = timedelta(microseconds=1)
_MIDNIGHT = datetime(2024, 1, 15)
_BIRTH_DATE = date(1970, 1, 1)

CUSTOMERS = [
    make.customer(
        "X1", ssn="123-45-6789", email="@", zip_code="12345\n", annual_income=50_000.0
    ),
    make.customer(
        "X2", ssn="123456789", zip_code="12", city="", last_updated=_MIDNIGHT
    ),
    make.customer(
        "X3",
        ssn="123456",
        address_line2="Rear",
        last_updated=_MIDNIGHT - _ONE_MICROSECOND,
    ),
    make.customer(
        "X4", ssn=" 123-45-6789", state_code="\t", phone_primary="1 (555) 010-0000"
    ),
    make.customer("X5", ssn="١٢٣-٤٥-٦٧٨٩", email="ÉVE@EXAMPLE.TEST", last_updated=None),
    make.customer(
        "X6", email="éve@example.test", last_name="O'Hara%", account_status="CLOSED"
    ),
    make.customer("X7", first_name="", last_name="", date_of_birth=_BIRTH_DATE, ssn=""),
    make.customer(
        "X8", first_name="😀nna", last_name="Lindqvist", date_of_birth=_BIRTH_DATE
    ),
    make.customer(
        "X9", first_name="😀nna", last_name="Lindquist", date_of_birth=_BIRTH_DATE
    ),
]

UPDATES = [
    make.update(10**9, "X1", NOON, email="a@example.test"),
    make.update(10**9, "X1", NOON, email="a@example.test"),
    make.update(10**9 + 1, "X1", NOON, email=None),
    make.update(10**9 + 2, "X1", _MIDNIGHT - _ONE_MICROSECOND, email=None),
    make.update(10**9 + 3, "X1", datetime(2024, 1, 17), credit_score=1),
    # This wall-clock time does not exist in the tests' session time zone (DST gap).
    make.update(10**9 + 4, "NEWCOMER", datetime(2024, 3, 10, 2, 30)),
]

VERSIONS = [
    make.version(10**10, "X1", date(2020, 1, 1)),
    make.version(
        10**10 + 1, "X1", date(2023, 1, 1), TODAY, is_current=1, credit_score=5
    ),
    make.version(10**10 + 2, "X2", TODAY, TODAY),
    make.version(10**10 + 3, "X4", date(2024, 1, 1), None, account_status="active"),
    make.version(10**10 + 4, "X4", date(2024, 1, 1), date(2024, 1, 10)),
    make.version(10**10 + 5, "X6", date(2022, 1, 1), date(2021, 1, 1)),
]

_APPROVED_FIELDS = {"customer_id": "X4", "status": "AUTO_APPROVE"}
APPLICATIONS = [
    make.application(
        "Y1", "X1", existing_debt=20_000.0, employment_years=2, collateral_value=0.0
    ),
    make.application("Y2", "X1", annual_income=0.0, interest_rate=None),
    make.application("Y3", "X2", interest_rate=None),
    make.application(
        "Y4", "X6", application_date=date(2024, 3, 31), requested_amount=10_000.0
    ),
    make.application("Y5", "UNKNOWN", requested_amount=-0.125, loan_type=""),
    make.application("Y6", requested_amount=1.005, term_months=1, **_APPROVED_FIELDS),
    make.application(
        "Y7",
        requested_amount=1000.0,
        interest_rate=-1.0,
        term_months=3,
        **_APPROVED_FIELDS,
    ),
    make.application(
        "Y8",
        requested_amount=0.004,
        application_date=date(2024, 1, 5),
        **_APPROVED_FIELDS,
    ),
    make.application("Y9", requested_amount=9e11, term_months=1500, **_APPROVED_FIELDS),
    make.application(
        "YA", requested_amount=0.36, interest_rate=0.0, **_APPROVED_FIELDS
    ),
]

SCORES = [
    make.score("Y3", datetime(2024, 1, 14)),
    make.score("Y5", datetime(2024, 1, 14) - _ONE_MICROSECOND),
    make.score("NOWHERE", datetime(2030, 1, 1)),
]

ADVERSE_ACTIONS = [
    make.adverse_action("Y6", date(2023, 12, 31), "y"),
    make.adverse_action("Y6", date(2023, 12, 31), "y"),
    make.adverse_action("Y4", date(2024, 3, 31)),
]

BILLS = [
    make.bill("Z1", 100.0, application_id="Y6", days_past_due=30),
    make.bill("Z1", 90.0, application_id="Y6", days_past_due=31),
    make.bill("Z1", 500.0, date(2024, 1, 16), application_id="Y6", days_past_due=91),
    make.bill("Z2", 5000.0, customer_id="X2", days_past_due=90),
    make.bill("Z2", 5000.0, customer_id="X2", days_past_due=90),
]

_AMOUNTS = [99.98, 99.99, 100.0, 100.01, 100.0101, 100.015, 0.0, -0.004, -100.005]
_REFERENCES = ["79927398713", "7992-7398-710", " ab0123456789\t", "0", "abc", "", "123"]
PAYMENTS = [
    *(make.payment(f"W{i}", "Z1", amount) for i, amount in enumerate(_AMOUNTS)),
    make.payment("W0", "Z1", _AMOUNTS[0]),
    make.payment("WA", "Z2", 5000.0),
    make.payment("WB", "Z2", 5000.01),
    make.payment("WB", "Z2", 5000.01),
    make.payment("WC", "Z2", 5000.0, date(2024, 1, 14)),
    *(
        make.payment(
            f"V{i}{suffix}", "Z1", 100.0, reconciled=None, reference_num=reference
        )
        for i, reference in enumerate(_REFERENCES)
        for suffix in "ab"
    ),
]

_EDGE_CASE_STRINGS = [
    "",
    "NULL",
    " x ",
    '"',
    '"a"|"b"',
    "a\\",
    '\\"',
    "a\r\nb",
    "\r",
    "\n\n",
    "#x",
    "\0",
    "😀",
]
REPORTS = [
    *(
        make.report(f"R{i}", text, NOON + _ONE_MICROSECOND)
        for i, text in enumerate(_EDGE_CASE_STRINGS)
    ),
    make.report("control", '\0"\0'),
    make.report("#first", "\nreport_id|report_type|quarter|generated_at|report_data\n"),
    make.report("kept", "x" * 100_000, datetime(2017, 1, 15)),
    make.report("expired", "x", datetime(2017, 1, 15) - _ONE_MICROSECOND),
]

ADDRESS_LINES = make.file_lines(
    "2024-01-15/zz/address_corrections.csv",
    "X1,old,,,,",
    'X1,"\t1 Streeter Street, ""Suite"" 2_drive éstreet ",suite 4," ","",12345-6789',
    "X2,,,,,123456789",
    "X3, , ,,, 1234-56789",
    'X4,5" Pipe Drive,,,,',
    'X5,"unclosed,,,,',
    'X6,"closed"early,,,,',
    '"",no id,,,,',
    " ,blank id,,,,12",
    " \t",
)

_VALID_LINE_TEMPLATE = "N{},X1,\tauto ,20000,60,6,,,60000,700,2024-01-15,PENDING_REVIEW"
_FIELD_VARIANTS = {
    0: ["", " ", "Y1", "N1"],
    3: ["1e3", " 20000.125 ", "+5", "5.", ".5", "-0.125", "NaN", "\t5", '"1,000"'],
    4: ["2147483648", "-1", "60.0", " ", "007"],
    5: ["", '""', "0", "-1"],
    7: ["0", "25000", "n/a"],
    10: [
        "2024-02-30",
        "2024-1-15",
        " 2024-02-29 ",
        "2024-01-15x",
        "0000-01-01",
        " ",
        "2023-10-01",
    ],
    11: ["", "a,b", '"open'],
}


def _build_application_lines() -> list[dict]:
    lines = []
    for field_index, variants in _FIELD_VARIANTS.items():
        for variant in variants:
            fields = _VALID_LINE_TEMPLATE.format(len(lines)).split(",")
            lines.append(
                ",".join([*fields[:field_index], variant, *fields[field_index + 1 :]])
            )
    return make.file_lines("2024-01-15/zz/daily_loan_applications.csv", *lines)


_VARIABLES = [
    ("a", "Var.b + row1.A"),
    ("b", "Var.a + Var.c"),
    ("c", "row2.C"),
    ("c", "row1.D"),
]
_OUTPUTS = {
    "looped": "Var.a + Var.unknown + row1.A.length() + xrow1.B + this.row2.E",
    "constant": '"a ? b : c" &&& (int) Math.abs(x)' + "😀" * 140,
    "unfilled": "",
}
_SHARED_OUTPUTS = {f"c{i}": f"row1.ODD_{i}" for i in range(4)}
JOB_FILES = [
    {"path": "top.item", "xml": "<r/>"},
    {
        "path": "odd/marked_0.item",
        "xml": "\N{BOM}<r><node/><!-- </r> --></r>\n<!-- fine -->",
    },
    {"path": "odd/nested_0.1.item", "xml": "<r><r><node/></r><node>text</node></r>"},
    {"path": "odd/trailing_0.1.item", "xml": "<r><node/></r>junk"},
    {"path": "odd/twice_0.1.item", "xml": "<r><node/></r><r><node/></r>"},
    {"path": "odd/crossed_0.1.item", "xml": "<r><a></b></r>"},
    {
        "path": "odd/unbound_0.1.item",
        "xml": '<j:r xmlns:k="urn:example:job"><node/></j:r>',
    },
    {"path": "odd/blank_0.1.item", "xml": " "},
    {"path": "odd/other.ITEM", "xml": "<r><node/></r>"},
    build_etl_job_file("odd/self_0.1.item", ["ODD_LOOP"], ["odd_loop"]),
    build_etl_job_file("odd/peer_0.9.item", ["ODD_LOOP"], ["x.ODD_LOOP", "ODD_END"]),
    build_etl_job_file("elsewhere/odd/peer_0.10.item", ["ODD_END"], ["ODD_T"]),
    build_job_file(
        "odd/bare_0.1.item",
        build_xml_element(
            "context",
            *(build_xml_element("contextParameter", name=name) for name in "pqrs"),
        ),
        "<node>\n</node><node></node><node>text</node><node> <a/> </node>",
        "<node><a><b v='c&#111;ntext.p'/><b v='/>'/><b w='x' v='context.q'/></a></node>",
        "<!-- <node v='context.r'/> --><connection label='context.s'/>",
    ),
    build_job_file(
        "odd/four_0.1.item", node("tMap", build_mapping_xml({"out": _SHARED_OUTPUTS}))
    ),
    build_job_file(
        "odd/five_0.1.item",
        node("tOther", build_mapping_xml({"out": {**_SHARED_OUTPUTS, "c": "1"}})),
    ),
    build_job_file(
        "odd/rate_0.5 pct_0.2.item",
        build_xml_element(
            "context",
            build_xml_element(
                "contextParameter", name="db", type="id_Password", value=FAKE_PASSWORD
            ),
            build_xml_element("contextParameter", name="a.b(", value=" <&> "),
            build_xml_element("contextParameter", name="a+b"),
            build_xml_element("contextParameter", name="deep"),
            build_xml_element("contextParameter", name="in_text"),
            build_xml_element("contextParameter", name=""),
            build_xml_element("contextParameter"),
        ),
        build_xml_element(
            "context", build_xml_element("contextParameter", name="db"), name="Prod"
        ),
        build_xml_element(
            "parameters",
            build_xml_element("routinesParameter"),
            build_xml_element("routinesParameter", name="K"),
        ),
        build_xml_element(
            "parameters", build_xml_element("routinesParameter", name="K")
        ),
        node(
            "tDBInput",
            QUERY="select valid_from FROM a.Odd_T, x join sys.dual",
            DB_VERSION="b",
        ),
        node(
            "tDBRow",
            QUERY="insert\ninto odd_new update  s.odd_old",
            TABLE="t",
            DB_VERSION="a",
        ),
        node(
            "tInputOutput",
            build_xml_element(
                "elementParameter",
                build_xml_element("item", value="context.deep"),
                name="TABLE",
            ),
            build_xml_element("note", "context.in_text"),
            TABLE='"overridden"',
            LABEL='""context.db_host context.a.b( context.aab"',
        ),
        node(
            "tMap",
            columns(),
            columns("A"),
            build_xml_element(
                "metadata", build_xml_element("column", nullable="TRUE", key="true")
            ),
            build_mapping_xml({"out": _OUTPUTS}, _VARIABLES),
            build_mapping_xml({"": {"": " "}}),
            UNIQUE_NAME="m",
        ),
        flow("a", "m", "row1"),
        flow("b", "m", "row2"),
        build_xml_element("connection"),
    ),
]

EDGE_CASE_ROWS = {
    "customer_master": CUSTOMERS,
    "customer_updates": UPDATES,
    "dim_customer": VERSIONS,
    "loan_application": APPLICATIONS,
    "loan_risk_scores": SCORES,
    "adverse_actions": ADVERSE_ACTIONS,
    "loan_balance": BILLS,
    "incoming_payments": PAYMENTS,
    "compliance_reports": REPORTS,
    "address_corrections": ADDRESS_LINES,
    "daily_applications": _build_application_lines(),
    "job_documents": JOB_FILES,
}


def write_tables_with_edge_cases(source_dir: Path, output_dir: Path) -> None:
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        extended_table = pa.concat_tables(
            [table, pa.Table.from_pylist(rows, table.schema)]
        )
        pq.write_table(extended_table, output_dir / f"{name}.parquet")
