"""Column expressions for money, dates, taxes, codes and text. All of them run in the JVM."""
