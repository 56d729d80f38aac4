"""End-to-end jobs (taking paths) and named reports over a folder of tables.

Every report is a function ``(spark, folder) -> DataFrame`` that reads the
input tables of ``folder`` (``dump_lines.parquet``, ``link_lines.parquet``,
...) and returns its result; ranking reports run their rounds eagerly and
return the final round.
"""
