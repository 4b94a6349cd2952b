"""Column names and schemas of the drawing tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 columns of a drawing export file, in file order.
EXPORT_COLUMNS = [
    "drawing_number",
    "revision",
    "client_name",
    "project_code",
    "drawing_title",
    "drawing_type",
    "material",
    "status",
    "issued_date",
    "drawn_by",
    "checked_by",
    "approved_by",
    "approved_date",
    "sheet_size",
    "superseded_by",
]

# Lineage columns added when a file lands.
LINEAGE_COLUMNS = ["source_file", "landed_at"]

RAW_COLUMNS = EXPORT_COLUMNS + LINEAGE_COLUMNS

KEY_COLUMNS = ["drawing_number", "revision"]
REQUIRED_COLUMNS = ["drawing_number", "client_name"]
DATE_PART_COLUMNS = ["issued_year", "issued_month"]
PUBLISHED_COLUMNS = RAW_COLUMNS + DATE_PART_COLUMNS

# Attributes that should not change between revisions of one drawing.
PER_DRAWING_ATTRIBUTES = [
    "client_name",
    "project_code",
    "drawing_title",
    "drawing_type",
    "material",
    "sheet_size",
]

# Columns that a change-feed row may rewrite on a revision.
CHANGE_VALUE_COLUMNS = ["status", "approved_by", "approved_date", "client_name", "superseded_by"]

CHANGE_COLUMNS = [
    "change_id",
    "drawing_number",
    "revision",
    "op",
    "changed_at",
    "received_at",
    "changed_by",
] + CHANGE_VALUE_COLUMNS

# Statuses a revision can have, in the order reports list them.
STANDARD_STATUSES = ["Draft", "Pending Approval", "Approved", "Rejected", "Superseded"]

EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS])

RAW_SCHEMA = T.StructType(
    EXPORT_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

EXPORT_HEADER = ",".join(EXPORT_COLUMNS)
