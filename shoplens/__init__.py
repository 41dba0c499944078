"""shoplens: retail analytics on Spark.

Batch and streaming jobs for a small online shop's data: invoice lines,
orders and the product catalog, web server access logs, a staff survey and
hand-entered person records. Every job is a function from DataFrames (or a
data folder) to a DataFrame, planned and run by Spark.
"""
