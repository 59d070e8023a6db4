"""Spark-native indexing and analytics for a multi-chain batch-auction token exchange.

The package turns the raw inputs of an exchange indexer -- JSON-RPC log and header
rows, order-book API documents, exported Parquet bundles and enrichment fetch logs --
into decoded, deduplicated, reorg-aware tables and the reports built on them.

Layout:

* ``functions``  -- column expressions: hex identifiers, exact 256-bit amounts,
  canonical JSON fingerprints, ABI decoding, timestamps.
* ``sources``    -- reading and landing raw inputs, bundle audit and export.
* ``operators``  -- DataFrame -> DataFrame transforms (versions, canonical views,
  decoding, normalization, reconciliation, backfill planning, work keys).
* ``plans``      -- batch jobs that write a warehouse (ingest, repair, import).
* ``streaming``  -- Structured Streaming jobs sharing the same transforms.
* ``queries``    -- one ``(spark, data_dir) -> DataFrame`` function per report.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
