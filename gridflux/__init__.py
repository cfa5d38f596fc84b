"""gridflux: power-grid telemetry analytics as Spark DataFrame operators.

Sub-packages:

* ``sources``   typed table scans, broker-message codecs, JDBC and table storage
* ``functions`` column expressions shared by the operators (station ids, bands, buckets)
* ``operators`` DataFrame-to-DataFrame transformations (filters, rollups, joins, windows)
* ``models``    forecasting, health and anomaly models built on Spark SQL and MLlib
* ``streaming`` Structured Streaming jobs over landed broker records and tables
* ``plans``     end-to-end jobs ``job(spark, data_root)`` that read the tables,
                run the operators and return (and where asked, store) the result
"""

__version__ = "0.1.0"
