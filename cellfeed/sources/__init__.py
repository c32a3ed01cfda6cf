"""Sources and sinks: feed files, line tables, append-only cell tables, text output."""
