"""Sales-rep KPI and web-shop order jobs expressed as Spark DataFrame plans.

The package computes campaign KPIs for direct-sales representatives
(qualification cycle, cycle-to-date sales, tier, gap to the next tier,
next tier date, qualified sales and first-time tier marks), keeps the KPI
snapshot and history tables up to date, and turns nested web-shop order
documents into a standard order document, in batch or as a stream.

Layout:

* ``sources``   - declared schemas, table readers, order-document parsing, writers
* ``functions`` - column expressions shared by the jobs (campaign arithmetic, text)
* ``operators`` - DataFrame -> DataFrame building blocks (joins, lookups, upserts)
* ``plans``     - runnable jobs over a folder of tables
* ``streaming`` - the order job over arriving documents
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
