"""Writers: date-keyed stores, per-archive text files and CSV exports."""
