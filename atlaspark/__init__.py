"""atlaspark: nested JSON API data on Spark.

Fetch JSON endpoints on executors, type their records against an explicit
nested schema, flatten structs, maps and arrays, and answer questions about
the entities in the result.  Every operator is a lazy DataFrame or Column
builder; nothing is collected to the Spark driver.
"""

__version__ = "0.1.0"
