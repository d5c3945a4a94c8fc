"""Back-office data jobs on Spark: car sales, cafés, staff and payroll, and food delivery."""
