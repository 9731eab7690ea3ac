"""Sources: tables from folders, inline rows, JSON text and Spark event logs."""
