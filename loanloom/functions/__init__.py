"""Column expression builders.

These take and return Spark SQL strings, so DataFrame jobs, streams and catalog views can share one
definition. All of them compile to built-in expressions; none uses a Python UDF.
"""
