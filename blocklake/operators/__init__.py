"""DataFrame -> DataFrame building blocks of the ETL."""
