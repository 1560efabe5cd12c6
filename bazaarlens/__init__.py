"""Marketplace analytics on Spark.

Reports over the raw tables of an online marketplace (orders, item lines,
payments, products, categories, customers and sellers), each written as a
DataFrame built from Spark's own operators so that Catalyst plans it and the
cluster runs it.  Most are lazy; a few store one intermediate table when
built because their plan reads it more than once.

Layout:

* ``sources``   declared schemas, checked loading and typed copies of the tables
* ``functions`` column expressions shared by the reports (periods, day counts,
                exact rounding, price bands)
* ``operators`` the reports and their shared intermediate tables
* ``plans``     jobs that read a folder of tables, run reports and write results
* ``streaming`` incremental versions of the counts for appended input
"""

from bazaarlens.sources.tables import MarketplaceTables, load_tables

__all__ = ["MarketplaceTables", "load_tables"]
