"""Jobs that apply the change log to the employees table and audit the log."""
