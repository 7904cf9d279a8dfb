"""Column expressions for dates, labels, money and display formats. All of them run inside the JVM."""
