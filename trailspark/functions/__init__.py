"""Column expressions and their rule tables. All expressions run in the JVM and require no shuffle."""
