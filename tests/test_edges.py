"""Small made-up rows at the edges: part files, fractional ids, rewritten outputs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_dir
from glosaflow.operators import analytics
from glosaflow.plans import filing, streams, writer
from glosaflow.plans.published import current
from glosaflow.sources import tables
from glosaflow.spec import RAW_TEXT_SCHEMA


def _raw(spark, *rows):
    day = dt.datetime(2024, 1, 5)
    return spark.createDataFrame(
        [(file, n, day, serie, "1001", "55", payer, "10,5", "C1", day, "0", None)
         for n, (file, serie, payer) in enumerate(rows, 2)],
        "_file string, _row long, gl_fecha timestamp_ntz, fc_serie string, fc_docn string, gl_docn string, "
        "nom_terce string, vr_glosa string, estatus1 string, fecha_gl timestamp_ntz, gr_docn string, fecha_rep string"
    ).select(*[f.name for f in RAW_TEXT_SCHEMA if f.name != "observacion"])


def test_streams_read_tables_of_several_part_files(spark, scratch_dir):
    rows = tables.read_text_rows(spark, data_dir("sf0.001"))
    rows.repartition(3).write.parquet(os.path.join(scratch_dir, "glosa_rows.parquet"))
    assert streams.clean_items_stream(spark, scratch_dir).count() == filing.clean_items(spark, scratch_dir).count() > 0


def test_export_keeps_spaces_and_quotes(spark, scratch_dir):
    from glosaflow.operators import cleaning
    items = cleaning.clean_text_rows(_raw(spark, ("2024-01.xlsx", " FE", 'The "Good" payer ')))
    writer.run_filing_export(items, f"{scratch_dir}/out")
    back = spark.read.options(header="true", escape='"', ignoreLeadingWhiteSpace="false",
                              ignoreTrailingWhiteSpace="false").csv(current(spark, f"{scratch_dir}/out"))
    values = {v for row in back.collect() for v in row}
    assert 'The "Good" payer ' in values and any(str(v).startswith(" FE") for v in values)
    assert "Tipo de Fila" in back.columns


def test_report_rerun_replaces_all_and_clean_rerun_replaces_one_month(spark, scratch_dir):
    from glosaflow.operators import cleaning
    january, february = _raw(spark, ("2024-01.xlsx", "FE", "A")), _raw(spark, ("2024-02.xlsx", "FE", "B"))
    for month in (january, february, february):
        writer.run_clean_items(month, f"{scratch_dir}/clean", f"{scratch_dir}/rejects")
    assert spark.read.parquet(f"{scratch_dir}/clean").count() == 2
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        writer.run_filing_report(cleaning.clean_text_rows(january), f"{scratch_dir}/report")
        filed = january.withColumn("gr_docn", F.lit("9"))
        writer.run_filing_report(cleaning.clean_text_rows(filed), f"{scratch_dir}/report")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.category for r in spark.read.parquet(current(spark, f"{scratch_dir}/report")).select("category").distinct().collect()] == ["T2"]


def test_sample_tells_keys_apart_by_where_the_null_is(spark):
    keys = spark.range(4000).select(F.lit("T1").alias("category"), F.lit("FE").alias("fc_serie"), F.col("id").alias("n"))
    first = keys.withColumns({"fc_docn": F.lit(None).cast("long"), "gl_docn": F.col("n")})
    second = keys.withColumns({"fc_docn": F.col("n"), "gl_docn": F.lit(None).cast("long")})
    drawn = [{r.n for r in analytics.audit_sample(x, 0.5).collect()} for x in (first, second)]
    assert drawn[0] != drawn[1]
