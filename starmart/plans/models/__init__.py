"""Statistical models of the retail chain's sales.

Models are fitted on aggregates that Spark computes over all rows, never on a sample, so the cost of the fitting step
doesn't grow with the number of invoices.
"""
