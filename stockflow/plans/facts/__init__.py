"""Gap-filled daily sales and inventory fact tables, and their data quality reports."""
