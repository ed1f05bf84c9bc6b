"""Where data comes from and goes to: tables, the lake, landed CSV files, work folders."""
