"""Housing series and charts from the national metro and county files."""
