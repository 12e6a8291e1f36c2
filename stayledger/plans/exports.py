"""Export jobs: the report sheets, CSV files for spreadsheet users, the dated report bundle and a
read-only SQL console over the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stayledger.model import Ledger
from stayledger.operators import sheets
from stayledger.operators.ledger_views import booking_costs, reservation_ledger
from stayledger.session import materialize, new_folder
from stayledger.sources.csv_sink import write_csv
from stayledger.sources.ledger_io import load_ledger


def export_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Every booking as 28 titled columns."""
    return sheets.export_reservations(load_ledger(spark, folder))


def export_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Every charge of every booking as 9 titled columns."""
    return sheets.export_charges(load_ledger(spark, folder))


def export_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every expense as 8 titled columns."""
    return sheets.export_expenses(load_ledger(spark, folder))


def export_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report as 11 titled columns."""
    return sheets.export_periods(load_ledger(spark, folder), "month").drop("_key")


def export_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The headline summary in long form."""
    return sheets.export_summary(load_ledger(spark, folder))


def export_cost_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """The cost breakdown, largest first."""
    return sheets.export_cost_breakdown(load_ledger(spark, folder))


def export_charge_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Charges by month of check-in and kind, with the Total row."""
    return sheets.export_charge_periods(load_ledger(spark, folder), "month").drop("_key")


def export_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Every side note, most recently edited first."""
    return sheets.export_notes(load_ledger(spark, folder).notes)


def write_sheet(df: DataFrame, sheet: str, path: str, order=(), written: Observation | None = None) -> DataFrame:
    """Write one sheet with its titled header row; returns the rendered records."""
    titles = SHEET_TITLES[sheet]
    cols = [c for c in titles if c in df.columns]
    return write_csv(df, path, cols, [titles[c] for c in cols], order, written)


def csv_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the expenses export as CSV files; returns each written data record's text."""
    ledger = load_ledger(spark, folder)
    path = new_folder(spark, "csv") + "/Expenses"
    return write_sheet(sheets.export_expenses(ledger), "expenses", path, order=[F.col("expense_date").desc()])


def bundle_sheets(ledger: Ledger, generated: dt.datetime) -> dict[str, tuple[DataFrame, str, list]]:
    """The eleven reports of the default scope: name -> (sheet, kind of sheet, sort order)."""
    month = sheets.export_periods(ledger, "month")
    year = sheets.export_periods(ledger, "year")
    total = materialize(sheets.charge_total_row(ledger))
    return {
        "Summary": (sheets.export_summary(ledger, generated=generated), "summary", [F.col("position")]),
        "Monthly": (month, "periods", [F.col("_key")]),
        "Yearly": (year.withColumnRenamed("period", "year"), "years", [F.col("_key")]),
        "Reservations": (sheets.export_reservations(ledger), "reservations", [F.col("check_in").desc_nulls_last(), F.col("confirmation_code")]),
        "Booking charges": (sheets.export_charges(ledger), "charges", [F.col("check_in").desc_nulls_last(), F.col("confirmation_code")]),
        "Charges by day": (sheets.export_charge_periods(ledger, "day", total=total), "charge_periods", [F.col("_key")]),
        "Charges by month": (sheets.export_charge_periods(ledger, "month", total=total), "charge_periods", [F.col("_key")]),
        "Charges by year": (sheets.export_charge_periods(ledger, "year", total=total), "charge_periods", [F.col("_key")]),
        "Expenses": (sheets.export_expenses(ledger), "expenses", [F.col("expense_date").desc()]),
        "Cost breakdown": (sheets.export_cost_breakdown(ledger), "cost_breakdown", [F.col("position")]),
        "Side notes": (sheets.export_notes(ledger.notes), "notes", [F.col("position")]),
    }


SHEET_TITLES = dict(sheets.TITLES)
SHEET_TITLES["years"] = {("year" if k == "period" else k): ("Year" if k == "period" else v) for k, v in sheets.TITLES["periods"].items()}
SHEET_TITLES["summary"] = {"item": "Item", "value": "Value"}


def report_bundle(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Write the eleven reports of the default scope as CSV files into one new folder named with
    the run date; returns (report, row_count) with each sheet's data rows as written.

    Every sheet reads the same ledger folder, which jobs never write in place, so all eleven
    describe one ledger state. Rows are counted while they are written; the manifest is eleven
    (name, count) pairs.
    """
    run_date = run_date or dt.date.today()
    ledger = load_ledger(spark, folder)
    base = f"{new_folder(spark, 'reports')}/{run_date.isoformat()}"
    manifest = []
    for name, (df, kind, order) in bundle_sheets(ledger, dt.datetime.now(dt.timezone.utc)).items():
        written = Observation()
        write_sheet(df, kind, f"{base}/{name}", order, written)
        manifest.append((name, written.get["row_count"]))
    return spark.createDataFrame(manifest, "report string, row_count bigint")


# Tables and views a console query may name.
CONSOLE_TABLES = ("listings", "reservations", "booking_charges", "expenses", "notes", "meta")

# The console's sample query: bookings and net profit per listing.
SAMPLE_QUERY = """
SELECT listing_name, COUNT(*) AS n, CAST(SUM(net) AS DECIMAL(38,3)) AS net
FROM reservation_ledger
GROUP BY listing_name
"""


def register_views(ledger: Ledger) -> None:
    """Register the six tables and the two derived views under their names."""
    for name in CONSOLE_TABLES:
        getattr(ledger, name).createOrReplaceTempView(name)
    booking_costs(ledger.booking_charges).createOrReplaceTempView("booking_costs")
    reservation_ledger(ledger, extra=()).createOrReplaceTempView("reservation_ledger")


def read_only_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run a console statement, refusing anything but a query.

    The text is first parsed as a query alone; statements that write, create, drop or set
    anything fail that parse and never reach execution.
    """
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(text)
    except Exception as exc:
        raise PermissionError("only read-only queries are allowed") from exc
    return spark.sql(text)


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """The console's sample query over the registered views."""
    register_views(load_ledger(spark, folder))
    return read_only_sql(spark, SAMPLE_QUERY)
