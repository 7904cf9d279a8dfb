"""Sales cube: aggregate measures by attributes, with filters, subtotals and drill-across between fact tables."""
