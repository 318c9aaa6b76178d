"""Jobs: read the stored tables, run the operators, write or return the reports.

Every job takes the folder holding the tables and returns a DataFrame.
"""
