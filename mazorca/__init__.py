"""mazorca: a PySpark warehouse for cocoa export reports.

It turns raw delivery tables (keyed export rows and line-by-line spreadsheet
exports in mixed encodings) into four star schemas and answers analytical
questions over them. Every job is a DataFrame plan; nothing fact-sized passes
through the Spark driver.
"""

__version__ = "0.1.0"
