"""Native column expressions for network log fields; all run inside the JVM."""
