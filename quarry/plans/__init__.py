"""End-to-end queries. Each module holds DataFrame-level query functions,
``*_at(spark, data_dir)`` entry points that read the raw tables from a folder,
and DuckDB statements of the exactly defined results."""
