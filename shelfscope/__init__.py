"""shelfscope: product-opportunity analytics on Spark.

Turns captured marketplace search pages, store catalogues and delivered listing
rows into a de-duplicated product catalogue, counts each product's
cross-platform competitors, scores every product on trend, profit, demand and
competition, and produces market reports, keyword analyses and alerts.

Sub-packages:

* ``sources``    -- table readers with declared schemas, page and catalogue extraction
* ``functions``  -- column expressions (text parsing, prompts, URLs)
* ``operators``  -- DataFrame-to-DataFrame jobs (scoring, competition, catalogue, reports)
* ``plans``      -- end-to-end jobs that read tables from a folder and run operators
* ``streaming``  -- Structured Streaming ingest, extraction and alerting
"""

__all__ = ["config", "schemas"]
