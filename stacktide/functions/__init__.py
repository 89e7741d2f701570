"""Column expressions. All run in the JVM except the HTML card parser, which is a Python UDF."""
