"""ticketlens: a Spark-native analytics library for support-quality reviews and billing exports.

The library turns raw exports of support tickets, human reviews and automated reviews into
fact and dimension tables with stable keys and comparable scores, loads nested billing
exports into a date-partitioned subscription table by per-file upsert, checks the built
tables for duplicate and missing keys, and offers reports, streaming jobs and small
learning jobs over the same data. Everything is expressed with DataFrames, Spark SQL and
Structured Streaming; Python runs on the executors only where a document written as a
Python literal has to be read.
"""

__version__ = "0.1.0"
