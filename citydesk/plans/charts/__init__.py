"""Monthly trend charts of city events and related reports."""
