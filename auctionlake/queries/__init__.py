"""Reports: one ``(spark, data_dir) -> DataFrame`` function per question.

Each function reads the input tables of ``data_dir`` and returns a lazy DataFrame with
the report's columns. Modules group the reports by subject: chain state, decoded
events and canonical views, orders, trades, competitions, metadata, backfill
planning, enrichment keys, bundles, and the ingest and streaming jobs.
"""
