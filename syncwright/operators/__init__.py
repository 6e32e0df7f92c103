"""DataFrame-to-DataFrame operators: deltas, checks, comparison, graphs, impact, ledger."""
