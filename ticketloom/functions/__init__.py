"""Column expressions for text and scores. All but the word diff run inside the JVM."""
