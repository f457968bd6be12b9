"""Writing the filing report: one output per non-empty category, replaced whole on rerun.

The whole job runs as: refuse an empty clean table before anything is
written, reconcile the category counts (a mismatch only warns), build the
report, write it aside partitioned by category with display column names, and
publish it (see :mod:`glosaflow.plans.published`), so a run that fails leaves the
earlier report readable. The positioned report lies in range partitions already;
they are written as they are, so every category's part files hold its rows in
report order, file by file. An empty category yields no partition, hence no output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glosaflow.operators import audit, cleaning, corrections, report
from glosaflow.operators.ordering import materialize
from glosaflow.plans.published import publish
from glosaflow.plans.workbooks import ALL_SOURCES_ORDER, all_sources
from glosaflow.sources import workbook
from glosaflow.spec import ORDER


class NoCleanItems(RuntimeError):
    """No row survived cleaning, so there is no report to write."""


def ensure_items(items: DataFrame) -> None:
    """Fail before writing anything when the clean item table is empty."""
    if not items.limit(1).collect():
        raise NoCleanItems("no objection row survived cleaning; nothing was written")


def write_report(positioned: DataFrame, out: str, fmt: str = "parquet") -> None:
    """Write a positioned report to a new folder, partitioned by category, under display names."""
    (report.export_rename(positioned).sortWithinPartitions("category", "position")
     .write.partitionBy("category").format(fmt).save(out))


def write_export(text: DataFrame, out: str) -> None:
    """Write the display-text report to a new folder as CSV, one folder per sheet, header row first."""
    names = report.display_names()
    renamed = text.select(
        "sheet", "position",
        *[F.col(c).alias(names.get(c, c)) for c in text.columns if c not in ("sheet", "position")])
    (renamed.sortWithinPartitions("sheet", "position").drop("position").write.partitionBy("sheet")
     .options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .csv(out))


def run_filing_report(items: DataFrame, out: str, null_safe: bool = False,
                      order: tuple[str, ...] = ORDER, fmt: str = "parquet") -> dict:
    """Clean items to the published report; returns the reconciliation figures and its ``folder``."""
    ensure_items(items)
    figures = audit.warn_on_mismatch(audit.reconcile_counts(items), null_safe)
    folder = publish(items.sparkSession, out, lambda path: write_report(
        report.filing_report(items, null_safe, order=order), path, fmt))
    return {**figures, "folder": folder}


def run_filing_export(items: DataFrame, out: str, null_safe: bool = False) -> str:
    """Clean items to the published display-text report, one CSV folder per sheet; returns its folder."""
    ensure_items(items)
    return publish(items.sparkSession, out, lambda path: write_export(
        report.export_text(report.filing_report(items, null_safe)), path))


def run_clean_items(raw: DataFrame, clean_out: str, rejects_out: str,
                    typed_cells: bool = False) -> None:
    """Write the clean item table and, apart from it, the quarantined rejects.

    The input schema is checked before anything runs. Both outputs are
    partitioned by export file, and a run replaces only the files it holds, so
    months can be written and rewritten one by one.
    """
    def write(df: DataFrame, out: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_file").parquet(out))

    clean = cleaning.clean_typed_rows(raw) if typed_cells else cleaning.clean_text_rows(raw)
    write(clean, clean_out)
    write(cleaning.cleaning_rejects(raw), rejects_out)


def run_workbook_ingest(files: DataFrame, rows_out: str, inventory_out: str) -> None:
    """Decode delivered workbooks into the raw item table and list every file's status."""
    sheets = materialize(workbook.decoded(files))
    workbook.rows_of(sheets).write.mode("overwrite").parquet(rows_out)
    workbook.inventory_of(sheets).write.mode("overwrite").parquet(inventory_out)


def run_workbook_corrections(delivered: DataFrame, resent: DataFrame, rows_out: str, impact_out: str, unusable_out: str) -> None:
    """Replace delivered workbooks by their re-sent versions and publish what follows from it.

    That is the corrected raw item table, the invoices that change, and the
    workbooks without any usable version.
    """
    found = corrections.versions(delivered, resent)
    for rows, out in ((corrections.corrected_rows(found), rows_out), (corrections.correction_impact(found), impact_out),
                      (corrections.unusable_workbooks(found), unusable_out)):
        publish(delivered.sparkSession, out, rows.write.parquet)


def run_filing_report_from_workbooks(files: DataFrame, out: str, inventory_out: str,
                                     null_safe: bool = False) -> dict:
    """Delivered workbooks to the written report, listing every file's status apart.

    Unreadable files and files without the data sheet add no rows and do not
    stop the job; the inventory is written first, so it exists even when the
    job then fails because no clean item remains.
    """
    sheets = materialize(workbook.decoded(files))
    workbook.inventory_of(sheets).write.mode("overwrite").parquet(inventory_out)
    items = cleaning.clean_text_rows(workbook.rows_of(sheets))
    return run_filing_report(items, out, null_safe)


def run_filing_report_all_sources(rows: DataFrame, typed: DataFrame, files: DataFrame, clean_out: str, out: str,
                                  inventory_out: str, null_safe: bool = False) -> dict:
    """All three deliveries to one clean item table and one written report, with every workbook's status.

    ``rows`` and ``typed`` are raw rows with text and numeric cells, ``files``
    delivered workbooks. The report reads the clean table as written, so
    its many passes decode no workbook again.
    """
    sheets = materialize(workbook.decoded(files))
    workbook.inventory_of(sheets).write.mode("overwrite").parquet(inventory_out)
    items = all_sources(cleaning.clean_text_rows(rows), cleaning.clean_typed_rows(typed),
                        cleaning.clean_text_rows(workbook.rows_of(sheets)))
    (items.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("source").parquet(clean_out))
    written = items.sparkSession.read.schema(items.schema).parquet(clean_out)
    return run_filing_report(written, out, null_safe, order=ALL_SOURCES_ORDER)
