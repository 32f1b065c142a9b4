"""Column expressions that use only built-in Spark functions and run entirely in the JVM."""

from pyspark.sql import Column

ColumnOrName = Column | str
