"""Column expressions that use only Spark built-ins and are independent of time zone and locale."""
