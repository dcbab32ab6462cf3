"""Data quality checks that report problems in incoming data and how the pipeline handles them."""
