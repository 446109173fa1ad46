"""``Column -> Column`` helpers that run inside the JVM."""
