"""Models trained on orders, using MLlib or closed-form aggregations."""
