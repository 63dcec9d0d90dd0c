"""Reading and writing access logs, reports and run folders."""
