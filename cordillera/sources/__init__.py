"""Sources: sheet cells, register CSV lines, export dumps and spreadsheet workbooks."""
