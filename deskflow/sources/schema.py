"""Declared schemas of the twelve raw tables, with the rules that go with them.

Money is decimal(10,2); timestamps have no time zone.  The status lists and
the check rules are what the source system declares; the data-quality jobs
report rows that break them.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "companies": (
        "company_id BIGINT, tax_code STRING, name STRING, sector STRING, phone STRING, "
        "email STRING, address STRING, registered_on DATE, active BOOLEAN"
    ),
    "members": (
        "member_id BIGINT, national_id STRING, first_name STRING, last_name STRING, "
        "birth_date DATE, phone STRING, email STRING, company_id BIGINT, registered_on DATE, "
        "last_access_at TIMESTAMP_NTZ, status STRING, "
        "badges ARRAY<STRUCT<badge_id: BIGINT, kind: STRING, code: STRING, active: BOOLEAN, "
        "issued_on: DATE>>"
    ),
    "plan_types": (
        "plan_type_id BIGINT, name STRING, price DECIMAL(10,2), duration_days INT, "
        "description STRING"
    ),
    "memberships": (
        "membership_id BIGINT, member_id BIGINT, plan_type_id BIGINT, start_date DATE, "
        "end_date DATE, status STRING, created_at TIMESTAMP_NTZ"
    ),
    "spaces": (
        "space_id BIGINT, code STRING, name STRING, space_type STRING, hourly_rate DECIMAL(10,2), "
        "capacity INT, floor INT, status STRING, "
        "opening_hours ARRAY<STRUCT<weekday: INT, opens: STRING, closes: STRING>>"
    ),
    "bookings": (
        "booking_id BIGINT, member_id BIGINT, space_id BIGINT, start_at TIMESTAMP_NTZ, "
        "end_at TIMESTAMP_NTZ, attendees INT, status STRING, amount DECIMAL(10,2), "
        "created_at TIMESTAMP_NTZ, cancel_reason STRING"
    ),
    "app_requests": (
        "request_id BIGINT, kind STRING, member_id BIGINT, plan_type_id BIGINT, space_id BIGINT, "
        "booking_id BIGINT, start_at TIMESTAMP_NTZ, end_at TIMESTAMP_NTZ, attendees INT, "
        "method STRING, reason STRING, requested_at TIMESTAMP_NTZ"
    ),
    "service_orders": (
        "order_id BIGINT, member_id BIGINT, service_id BIGINT, service_name STRING, "
        "booking_id BIGINT, quantity INT, unit_price DECIMAL(10,2), subtotal DECIMAL(10,2), "
        "ordered_at TIMESTAMP_NTZ, status STRING"
    ),
    "invoices": (
        "invoice_id BIGINT, invoice_number STRING, member_id BIGINT, company_id BIGINT, "
        "membership_id BIGINT, booking_id BIGINT, origin STRING, subtotal DECIMAL(10,2), "
        "surcharge DECIMAL(10,2), total DECIMAL(10,2), balance DECIMAL(10,2), status STRING, "
        "issued_on DATE, due_on DATE, void_reason STRING, "
        "lines ARRAY<STRUCT<line_id: BIGINT, concept: STRING, concept_type: STRING, "
        "ref_id: BIGINT, quantity: INT, unit_price: DECIMAL(10,2), amount: DECIMAL(10,2)>>"
    ),
    "payments": (
        "payment_id BIGINT, invoice_id BIGINT, method STRING, amount DECIMAL(10,2), "
        "paid_at TIMESTAMP_NTZ, status STRING, reference STRING"
    ),
    "access_log": (
        "access_id BIGINT, member_id BIGINT, badge_id BIGINT, membership_id BIGINT, "
        "booking_id BIGINT, credential_kind STRING, presented_code STRING, "
        "entered_at TIMESTAMP_NTZ, exited_at TIMESTAMP_NTZ, result STRING, reject_reason STRING"
    ),
    "door_scans": (
        "scan_id BIGINT, presented_code STRING, credential_kind STRING, direction STRING, "
        "scanned_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, device STRING"
    ),
}

# First column of every table: its row id.
ROW_ID: dict[str, str] = {name: ddl.split(" ", 1)[0] for name, ddl in SCHEMAS.items()}

# Tables whose feed may deliver the same row more than once (identical copies).
REDELIVERED = {"app_requests", "payments", "access_log", "door_scans"}

# Allowed status values per table, exactly as the source declares them.
STATUS_VALUES: dict[str, tuple[str, ...]] = {
    "members": ("Active", "Inactive"),
    "memberships": ("Active", "Suspended", "Expired", "Cancelled"),
    "spaces": ("Available", "Maintenance", "Inactive"),
    "bookings": ("Pending", "Confirmed", "Cancelled", "Completed", "No show"),
    "service_orders": ("Active", "Finished", "Blocked"),
    "invoices": ("Pending", "Partial", "Paid", "Void", "Overdue"),
    "payments": ("Paid", "Pending", "Cancelled"),
}

# Column holding the status value checked against STATUS_VALUES.
STATUS_COLUMN: dict[str, str] = {
    "members": "status",
    "memberships": "status",
    "spaces": "status",
    "bookings": "status",
    "service_orders": "status",
    "invoices": "status",
    "payments": "status",
}

# Canonical payment method names.
PAYMENT_METHODS = ("Card", "Cash", "Transfer", "Wallet")

# Booking states that hold a space.
LIVE_BOOKING = ("Pending", "Confirmed", "Completed")

# Invoice states with money still owed.
OPEN_INVOICE = ("Pending", "Partial", "Overdue")


def struct_of(name: str) -> StructType:
    """Declared StructType of a table."""
    return StructType.fromDDL(SCHEMAS[name])
