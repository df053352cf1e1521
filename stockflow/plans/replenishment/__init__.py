"""Safety stock, reorder points, order quantities and their business impact."""
