"""Staff data: hourly rates and rate history, timesheets, project bonuses and payroll."""
