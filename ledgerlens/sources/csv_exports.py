"""Parse raw brokerage CSV exports into typed transaction rows.

An export holds a holdings table, blank lines, then a transaction table whose header
starts with ``Account Number,Trade Date``. Every line ends with a comma. Cells may be
quoted, with commas, doubled quotes and line breaks inside the quotes.

Each file is one input row, so the parse needs no shuffle: records and cells are cut
with quote-aware regular expressions inside the JVM, the header is located with
array functions on the same row, and only then are the records exploded. Files
without exactly one transaction header, and records whose cell count differs from
the header's, are returned separately for quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# One CSV record: quoted cells may span lines; ends at LF, CRLF or the end. A carriage return alone is text.
RECORD_PATTERN = r'((?:"(?:[^"]|"")*+"|[^"\r\n]++|\r(?!\n))*+)(?:\r\n|\n|$)'
# One cell of a record with a comma put before it: a quoted cell or a run without commas.
CELL_PATTERN = r',("(?:[^"]|"")*+"|[^,]*+)'

# The transaction table's output columns and types, by normalized header name.
TRANSACTION_COLUMNS = (
    ("account_number", "string"),
    ("trade_date", "date"),
    ("settlement_date", "date"),
    ("transaction_type", "string"),
    ("transaction_description", "string"),
    ("investment_name", "string"),
    ("symbol", "string"),
    ("shares", DecimalType(18, 6)),
    ("share_price", DecimalType(12, 4)),
    ("principal_amount", DecimalType(18, 2)),
    ("commissions_and_fees", DecimalType(18, 2)),
    ("net_amount", DecimalType(18, 2)),
    ("accrued_interest", DecimalType(18, 2)),
    ("account_type", "string"),
)

DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")


@dataclass(frozen=True)
class ParsedExports:
    """Typed rows, files without exactly one transaction header, and bad records, if the format knows any."""

    rows: DataFrame
    bad_files: DataFrame
    bad_records: DataFrame | None = None


def _cells(record: Column) -> Column:
    """Cells of a record, unquoted and trimmed; the empty cell after a final comma is dropped."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL_PATTERN), 1)
    raw = F.when(record.endswith(","), F.slice(raw, 1, F.size(raw) - 1)).otherwise(raw)

    def unquote(cell: Column) -> Column:
        quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
        inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        return F.trim(F.when(quoted, inner).otherwise(cell))

    return F.transform(raw, unquote)


def _header_name(cell: Column) -> Column:
    """Header text lower-cased, runs of non-alphanumerics made one underscore."""
    return F.regexp_replace(F.lower(cell), r"[^a-z0-9]+", "_")


# A record whose first two cells, unquoted and trimmed, are the transaction header's.
HEADER_PATTERN = r'^\s*("?)\s*Account Number\s*\1\s*,\s*("?)\s*Trade Date\s*\2\s*(,|$)'


def _is_transaction_header(record: Column) -> Column:
    return record.rlike(HEADER_PATTERN)


def cell_named(names: Column, cells: Column, name: str) -> Column:
    """The cell under a header name, the first one if the name repeats; null if there is none."""
    return F.get(cells, (F.array_position(names, name) - 1).cast("int"))


def _typed(value: Column, dtype) -> Column:
    text = F.when(value != "", value)
    if dtype == "string":
        return text
    if dtype == "date":
        return F.coalesce(*[F.try_to_date(text, fmt) for fmt in DATE_FORMATS])
    return text.try_cast(dtype)


def parse_export_files(files: DataFrame) -> ParsedExports:
    """Parse ``files`` (file_name, body) into typed rows keyed by (source_file, row_seq).

    Every array is built once per file and handed whole to a higher-order function or
    to the generator, so no step re-splits a body per record.
    """
    staged = files.select(
        F.col("file_name").alias("source_file"),
        F.regexp_extract_all(
            F.regexp_replace("body", "^\ufeff", ""), F.lit(RECORD_PATTERN), 1
        ).alias("_records"),
    )
    staged = staged.select(
        "source_file",
        "_records",
        F.filter(
            F.transform("_records", lambda record, i: F.when(_is_transaction_header(record), i + 1)),
            lambda at: at.isNotNull(),
        ).alias("_headers"),
    )
    bad_files = staged.where(F.size("_headers") != 1).select(
        "source_file",
        F.when(F.size("_headers") == 0, F.lit("no_transaction_header"))
        .otherwise(F.lit("several_transaction_headers"))
        .alias("reason"),
        F.size("_headers").cast("long").alias("header_count"),
    )
    good = staged.where(F.size("_headers") == 1).select(
        "source_file",
        "_records",
        F.get(F.col("_headers"), 0).alias("_header_at"),
    )
    good = good.select(
        "source_file",
        "_header_at",
        F.transform(_cells(F.get(F.col("_records"), F.col("_header_at") - 1)), _header_name).alias("_names"),
        F.slice("_records", F.col("_header_at") + 1, F.size("_records")).alias("_body"),
    )
    records = good.select(
        "source_file",
        "_header_at",
        "_names",
        F.posexplode(
            F.transform(
                "_body",
                lambda record: F.struct(
                    (F.trim(record) == F.lit("")).alias("blank"), _cells(record).alias("cells")
                ),
            )
        ).alias("_pos", "_record"),
    )
    records = records.where(~F.col("_record.blank")).select(
        "source_file",
        (F.col("_header_at") + F.col("_pos") + 1).cast("long").alias("row_seq"),
        "_names",
        F.col("_record.cells").alias("_cells"),
    )
    fits = F.size("_cells") == F.size("_names")
    bad_records = records.where(~fits).select(
        "source_file",
        "row_seq",
        F.lit("cell_count").alias("reason"),
        F.size("_cells").cast("long").alias("cells"),
        F.size("_names").cast("long").alias("expected"),
    )
    rows = records.where(fits).select(
        "source_file",
        "row_seq",
        *[_typed(cell_named(F.col("_names"), F.col("_cells"), name), dtype).alias(name) for name, dtype in TRANSACTION_COLUMNS],
    )
    return ParsedExports(rows=rows, bad_files=bad_files, bad_records=bad_records)


def ingest_export_files(files: DataFrame) -> DataFrame:
    """Typed transaction rows of every well-formed file and record."""
    return parse_export_files(files).rows


def write_parsed_exports(parsed: ParsedExports, folder: str) -> None:
    """Write parsed rows and the quarantine tables under ``folder``, one subfolder each."""
    parsed.rows.write.mode("errorifexists").parquet(f"{folder}/transactions")
    parsed.bad_files.write.mode("errorifexists").parquet(f"{folder}/quarantined_files")
    if parsed.bad_records is not None:
        parsed.bad_records.write.mode("errorifexists").parquet(f"{folder}/quarantined_records")


# The holdings table's header: first two cells, unquoted and trimmed.
HOLDINGS_HEADER_PATTERN = r'^\s*("?)\s*Account Number\s*\1\s*,\s*("?)\s*Investment Name\s*\2\s*(,|$)'

HOLDING_COLUMNS = (
    ("account_number", "string"),
    ("investment_name", "string"),
    ("symbol", "string"),
    ("shares", DecimalType(18, 6)),
    ("share_price", DecimalType(12, 4)),
    ("total_value", DecimalType(18, 2)),
)


def parse_holdings_sections(files: DataFrame) -> DataFrame:
    """Rows of the holdings table at the top of each export, one per position.

    The table runs from its ``Account Number,Investment Name`` header to the first
    blank record or transaction header. Records with the wrong cell count are skipped.
    Output: source_file, received_on, row_seq and the typed holding columns.
    """
    staged = files.select(
        F.col("file_name").alias("source_file"),
        F.to_date("received_at").alias("received_on"),
        F.regexp_extract_all(F.regexp_replace("body", "^\ufeff", ""), F.lit(RECORD_PATTERN), 1).alias("_records"),
    )
    staged = staged.select(
        "source_file",
        "received_on",
        "_records",
        F.array_min(
            F.filter(
                F.transform("_records", lambda r, i: F.when(r.rlike(HOLDINGS_HEADER_PATTERN), i + 1)),
                lambda at: at.isNotNull(),
            )
        ).alias("_start"),
    ).where(F.col("_start").isNotNull())
    staged = staged.select(
        "source_file",
        "received_on",
        "_start",
        F.transform(_cells(F.get(F.col("_records"), F.col("_start") - 1)), _header_name).alias("_names"),
        F.slice("_records", F.col("_start") + 1, F.size("_records")).alias("_after"),
    )
    stops = F.transform("_after", lambda r: (F.trim(r) == F.lit("")) | _is_transaction_header(r))
    first_stop = F.array_position(stops, True)
    staged = staged.select(
        "source_file",
        "received_on",
        "_start",
        "_names",
        F.when(first_stop > 0, F.slice("_after", 1, first_stop - 1)).otherwise(F.col("_after")).alias("_section"),
    )
    rows = staged.select(
        "source_file",
        "received_on",
        "_start",
        "_names",
        F.posexplode(F.transform("_section", lambda r: F.struct(_cells(r).alias("cells")))).alias("_pos", "_record"),
    ).where(F.size("_record.cells") == F.size("_names"))
    return rows.select(
        "source_file",
        "received_on",
        (F.col("_start") + F.col("_pos") + 1).cast("long").alias("row_seq"),
        *[_typed(cell_named(F.col("_names"), F.col("_record.cells"), name), dtype).alias(name) for name, dtype in HOLDING_COLUMNS],
    )
