"""Column expressions over RDF terms. All of them run inside the JVM."""
