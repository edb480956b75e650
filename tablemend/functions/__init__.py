"""Column expressions for text, money, dates, document numbers and language maps. All of them run in the JVM."""
