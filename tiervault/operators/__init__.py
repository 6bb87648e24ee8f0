"""DataFrame-to-DataFrame steps: raw events, type-2 refresh, history, revenue, checks, landing."""
