"""Reports for dashboards and investigations, implemented as transformations of log DataFrames."""
