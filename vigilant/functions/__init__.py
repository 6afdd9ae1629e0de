"""Column expressions shared by the operators; all run inside the JVM except
the JSON judge, which reproduces Python's JSON grammar in an Arrow-batched UDF."""
