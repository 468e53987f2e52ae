"""trialspark: harmonise, de-identify, validate and summarise clinical-trial tables on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from native Spark
expressions, so Catalyst can prune columns, push filters into the scan and keep the
work inside whole-stage code generation.  Sub-packages:

* ``functions``  column expressions: masks, text-date handling, casts, type ladder
* ``sources``    readers and writers for file namespaces, catalogs and JDBC
* ``operators``  table operators: rules, harmonisation, records, quality, analytics
* ``plans``      whole jobs over a source namespace (masking, unification, reports)
* ``streaming``  Structured Streaming versions of the masking and unification jobs
"""

__version__ = "0.1.0"
