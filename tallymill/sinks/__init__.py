"""Output sinks: run folders, TSV files and formatted reports."""
