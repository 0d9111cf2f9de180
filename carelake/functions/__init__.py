"""Native column expressions. They read no data and run entirely in the JVM, with no Python UDFs."""
