"""DataFrame -> DataFrame operators: checks, validation, master data, gaps, history, ledgers, statistics, backfill."""
