"""A sales data warehouse and OLAP cube built on PySpark.

Order system extracts are loaded into nine dimension tables and three fact tables, and validated against key
and range constraints. The cube supports queries on price gaps, sales by currency and order statuses.
"""
