"""Column expressions for the catalogue's text, prices, rates and dates. All of them run inside the JVM."""
