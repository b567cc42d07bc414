"""Sources and sinks: typed tables, raw CSV feeds, staged table refresh."""
