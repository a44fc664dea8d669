"""Writers: staged table replacement, appends and CSV export."""
