"""Waybill: a parcel-logistics data warehouse on Apache Spark.

Each job takes a SparkSession and a source directory of tables and returns a DataFrame. Jobs that write output also
take a target directory. Run ``python -m waybill --help`` to list the available jobs.
"""
