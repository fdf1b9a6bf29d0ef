"""Jobs that read the tables and run the operators, one function per report."""
