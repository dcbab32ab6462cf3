"""Business analytics on sales data: orders enriched with revenue and date parts, as in the silver table."""
