"""Jobs: analyses wired to table folders, reports that write results, daily refreshes."""
