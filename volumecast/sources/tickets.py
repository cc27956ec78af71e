"""The ticket export: its fixed 53-field schema, the positional CSV scan and the
stored ticket table.

An export file is CSV with one header line. Fields are bound by position, not by
header name, so exports whose header text changes still load. Short rows get
NULLs, long rows lose their extra fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _S, _TS = T.LongType(), T.StringType(), T.TimestampNTZType()

# The export's fields in export order, with their types.
EXPORT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("ticket_id", _L), ("subject", _S), ("status", _S), ("priority", _S), ("source", _S),
    ("type", _S), ("agent", _S), ("ticket_group", _S), ("created_time", _TS),
    ("due_by_time", _TS), ("resolved_time", _TS), ("closed_time", _TS),
    ("last_update_time", _TS), ("initial_response_time", _TS), ("time_tracked", _S),
    ("first_response_time_in_hrs", _S), ("resolution_time_in_hrs", _S),
    ("agent_interactions", _L), ("customer_interactions", _L), ("resolution_status", _S),
    ("first_response_status", _S), ("ticket_tags", _S), ("survey_results", _S),
    ("association_type", _S), ("product", _S), ("uw_category", _S),
    ("every_response_status", _S), ("uw_subcategory", _S), ("escalation_group", _S),
    ("primary_root_cause", _S), ("primary_root_cause_detail", _S),
    ("secondary_root_cause_group", _S), ("secondary_root_cause", _S),
    ("secondary_root_cause_detail", _S), ("category", _S), ("sub_category", _S),
    ("detail", _S), ("technicians_decision_classification", _S), ("rally_number", _S),
    ("change_management_number", _S), ("requester_type", _S), ("inquiry_category", _S),
    ("inquiry_sub_category", _S), ("voicemail", _S), ("contact_id", _S),
    ("call_transferred_to", _S), ("cse_product_related", _S), ("state", _S),
    ("product2", _S), ("sentiment_analysis", _S), ("jira_number", _S), ("full_name", _S),
    ("contact_id2", _S),
)
EXPORT_COLUMNS: tuple[str, ...] = tuple(n for n, _ in EXPORT_FIELDS)

# Load columns added to every stored ticket row.
LOAD_FIELDS: tuple[tuple[str, T.DataType], ...] = (("source_file", _S), ("loaded_at", _TS))

TICKET_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in EXPORT_FIELDS + LOAD_FIELDS])
EXPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXPORT_FIELDS])
# What the CSV reader sees: 53 positional text fields.
RAW_EXPORT_SCHEMA = T.StructType(
    [T.StructField(f"c{i + 1}", T.StringType(), True) for i in range(len(EXPORT_FIELDS))])

# Time layout written by the export tool: ISO date and time, optional fraction.
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# How export CSV files are parsed: header skipped, RFC 4180 quoting (doubled
# quotes, separators and line breaks inside quotes), bad values kept as text.
EXPORT_CSV_OPTIONS = {
    "header": True,
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "mode": "PERMISSIVE",
    "enforceSchema": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_tickets(spark: SparkSession, path: str) -> DataFrame:
    """The stored ticket table (Parquet) with its declared schema, so no inference
    runs and unused columns are pruned from the scan."""
    return spark.read.schema(TICKET_SCHEMA).parquet(path)


def scan_ticket_csv(spark: SparkSession, path: str, *, multiline: bool = True,
                    sep: str = ",", named_folders: bool = False) -> DataFrame:
    """Read a folder of export CSV files as 53 positional text fields.

    The header line is skipped and ignored. Quoted fields may hold the separator,
    doubled quotes and line breaks when ``multiline`` is true; a multi-line CSV
    file cannot be split, so parallelism is one task per file. Set it to False for
    exports known to be single-line to let Spark split large files.
    The source file of each record is kept in ``source_file``: its path or, with
    ``named_folders``, the name in its folder, ``source_file=<name>``.
    """
    options = {**EXPORT_CSV_OPTIONS, "sep": sep, "multiLine": multiline}
    if named_folders:
        schema = T.StructType([*RAW_EXPORT_SCHEMA.fields, T.StructField("source_file", _S)])
        return spark.read.schema(schema).options(**options).csv(path)
    raw = spark.read.schema(RAW_EXPORT_SCHEMA).options(**options).csv(path)
    return raw.withColumn("source_file", F.input_file_name())


def type_tickets(raw: DataFrame, *, strict: bool = False,
                 time_format: str = EXPORT_TIME_FORMAT) -> DataFrame:
    """Name and type the positional fields.

    Lenient mode (default) turns a value that does not parse into NULL; strict
    mode fails the job on it, whatever the session's ANSI setting. Empty fields
    are NULL in both. Times in the export's ISO layout are read as wall-clock
    values without a time zone; a custom ``time_format`` is parsed through the
    session time zone, so use UTC sessions for such exports.

    A ticket id that does not parse keeps its text in ``bad_ticket_id``, the last
    column, which is NULL for all other records."""
    out = []
    for i, (name, dtype) in enumerate(EXPORT_FIELDS):
        c = F.nullif(F.col(f"c{i + 1}"), F.lit(""))
        if isinstance(dtype, T.TimestampNTZType):
            typed = (c.try_cast("timestamp_ntz") if time_format == EXPORT_TIME_FORMAT
                     else F.try_to_timestamp(c, F.lit(time_format)).cast("timestamp_ntz"))
        elif isinstance(dtype, T.LongType):
            typed = c.try_cast("long")
        else:
            out.append(c.alias(name))
            continue
        if strict:
            bad = c.isNotNull() & (F.trim(c) != "") & typed.isNull()
            typed = F.when(bad, F.raise_error(F.concat(F.lit(f"unparsable {name}: "), c))).otherwise(typed)
        out.append(typed.alias(name))
    extra = [F.col(n) for n in raw.columns if not n.startswith("c") or not n[1:].isdigit()]
    id_text = F.nullif(F.col("c1"), F.lit(""))
    return raw.select(*out, *extra, F.when(id_text.try_cast("long").isNull(), id_text).alias("bad_ticket_id"))
