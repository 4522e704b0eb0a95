"""Sensor analytics on Spark for wearable recordings and smart-home messages.

The package turns raw wearable logs and smart-home JSON messages into clean,
standardised signals, a star-schema fact table, activity reports, anomaly
detections (k-means and a distributed isolation forest) and monitoring and
alert tables.  Everything is written with DataFrames, Spark SQL, MLlib and
Structured Streaming; Python runs on executors only where Spark has no
built-in equivalent (JSON validity checks, growing isolation trees and
scoring them).

Layout:

* ``sources``    readers for tables, landed log files and message logs
* ``functions``  column expressions (file names, hashing, JSON decoding)
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      whole jobs over a folder of tables, one function per report
* ``streaming``  Structured Streaming jobs with checkpoints
"""

__all__ = ["schemas"]
