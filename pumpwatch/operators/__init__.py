"""DataFrame operators keyed by well: windows, sequences, statistics, models, rules and roll-ups."""
